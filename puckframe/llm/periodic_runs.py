"""Find periodic runs of words: stretches that repeat one phrase over and over.

The first phase of Baier's suffix sorter groups the positions of a text by the
longest Lyndon word that begins there. Run once under the words' order and once
under its reverse, it meets the Lyndon root of every run. Where two equal roots
lie side by side, their longest common extension to both sides is the run.

Every window of five words in a run lies there again one period away. Stretches
without such repeats cannot hold a run, so they are left out before the grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckframe.llm.words import hashed_windows, mix, text_slices

#: A run has at least this many words and this many times its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Any window of this many words in such a run lies there again one period away.
_WINDOW = 5
#: Bytes of text that are searched at a time.
SLICE_BYTES = 4_000_000
_RESULT = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def lyndon_groups(order: np.ndarray, firsts: np.ndarray) -> tuple[list[int], list[int]]:
    """For each position, the length of its longest Lyndon word and a number that equal words share.

    ``order`` holds the positions by their word, greatest word first, each word's
    positions ascending; ``firsts`` says where each word begins in it.
    """
    count = len(order)
    members = [own.tolist() for own in np.split(order, firsts[1:])]
    lengths = [1] * len(members)
    lower = [*range(1, len(members)), -1]  # groups from greatest to least
    upper = [*range(-1, len(members) - 1)]
    group, length = [0] * count, [0] * count
    for number, own in enumerate(members):
        for i in own:
            group[i] = number
    # Open positions form a ring that is closed by position ``count``.
    before, after = [count, *range(count)], [*range(1, count + 1), 0]
    now = 0
    while now >= 0:
        size, joined, last, times = lengths[now], {}, count, 0
        for i in members[now]:
            if group[i] != now:
                continue  # joined a greater group
            length[i] = size
            prior, rest = before[i], after[i]
            after[prior], before[rest] = rest, prior
            if prior == last:
                times += 1
            else:
                if last != count:
                    joined.setdefault((times, group[last]), []).append(last)
                last, times = prior, 1
        if last != count:
            joined.setdefault((times, group[last]), []).append(last)
        # The word before gains one copy of this word for each of its followers here.
        for (times, old), own in sorted(joined.items(), reverse=True) if len(joined) > 1 else joined.items():
            new, above = len(members), upper[old]
            members.append(own)
            lengths.append(lengths[old] + times * size)
            lower.append(old)
            upper.append(above)
            lower[above], upper[old] = new, new
            for i in own:
                group[i] = new
        now = lower[now]
    return length, group


def _extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Begin and end of the longest stretch around two equal neighbours that keeps their period."""
    ends = []
    for apart, step in ((words[at + period :], words[at:]), (words[: at + period][::-1], words[:at][::-1])):
        size, done, block = min(len(apart), len(step)), 0, 64
        while done < size:
            differ = np.flatnonzero(apart[done : min(size, done + block)] != step[done : min(size, done + block)])
            if len(differ):
                done += int(differ[0])
                break
            done, block = min(size, done + block), 2 * block
        ends.append(done)
    return at - ends[1], at + period + ends[0]


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers as start, length, period, in that order."""
    found = set()
    if len(words) < LEAST_WORDS:
        return []
    ascending = np.argsort(words, kind="stable")
    firsts = np.flatnonzero(np.diff(words[ascending], prepend=-1))
    blocks = np.split(ascending, firsts[1:])[::-1]
    descending = np.concatenate(blocks)
    for order, begins in ((ascending, firsts), (descending, np.cumsum([0, *map(len, blocks[:-1])]))):
        length, group = map(np.array, lyndon_groups(order, begins))
        places = np.arange(len(words))
        after = np.minimum(places + length, len(words) - 1)
        paired = np.flatnonzero((group[after] == group) & (after > places))
        prior = paired - length[paired]
        for i in paired[(prior < 0) | (group[np.maximum(prior, 0)] != group[paired])].tolist():
            period = int(length[i])
            begin, end = _extended(words, i, period)
            if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.add((begin, end - begin, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_stretches(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begins and ends of the stretches that hold all runs of some texts.

    ``words`` has the texts' word numbers one after another and ``first`` where
    each text begins, with the end. A stretch stays if each of its windows lies
    again within a quarter of the stretch, the longest period of a run in it.
    """
    if len(words) < _WINDOW:
        return
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    last = len(words) - _WINDOW + 1
    windows = hashed_windows(words.astype(np.uint64), _WINDOW) + mix(text[:last].astype(np.uint64))
    order = np.argsort(windows, kind="stable")
    gaps = np.where(windows[order[1:]] == windows[order[:-1]], np.diff(order), len(words))
    apart = np.empty(last, np.int64)
    apart[order] = np.minimum(np.append(gaps, len(words)), np.append(len(words), gaps))
    apart[text[:last] != text[_WINDOW - 1 :]] = len(words)
    places = np.flatnonzero(apart < len(words))
    for _ in range(3):  # leaving out windows shortens stretches, which leaves out more
        begins = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        sizes = np.diff(np.append(begins, len(places))) + _WINDOW - 1
        places = places[LEAST_PERIODS * apart[places] <= np.repeat(sizes, sizes - _WINDOW + 1)]
    begins = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    ends = np.flatnonzero(np.diff(places, append=len(words) + 1) != 1)
    yield from zip(places[begins].tolist(), (places[ends] + _WINDOW).tolist())


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column, and where each text's words begin."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    flat, offsets = pc.list_flatten(lists), lists.offsets.to_numpy()
    filled = pc.not_equal(flat, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return flat.filter(filled), before[offsets - offsets[0]]


def _after_first_period(runs: list[tuple[int, int, int]], count: int) -> np.ndarray:
    """Which words some run holds after its first period."""
    edges = np.zeros(count + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def find_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: doc_id, n_words, runs (start, length, period), collapsed.

    Words lie between ASCII white space and are numbered from 0. ``collapsed`` is
    the text with each run cut down to its first period, words joined by one
    space. Only doc_id and text are read. A null or empty text has no words and
    no runs; repeated rows give repeated rows, an empty table gives none.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, j - i) for whole in batches for i, j in text_slices(whole.column(1), SLICE_BYTES)):
            words, first = _split(batch.column(1))
            numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            kept, found = np.ones(len(words), bool), [[] for _ in range(batch.num_rows)]
            for begin, end in repeating_stretches(numbers, first):
                runs = runs_of(numbers[begin:end])
                kept[begin:end] &= ~_after_first_period(runs, end - begin)
                text = int(np.searchsorted(first, begin, "right")) - 1
                found[text] += [(start + begin - int(first[text]), length, period) for start, length, period in runs]
            left = np.concatenate([[0], np.cumsum(kept)])[first]
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), pa.scalar(" ", pa.large_string()))
            runs = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in found]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            columns = [batch.column(0), pa.array(np.diff(first)), pa.array(runs, kind), collapsed.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _RESULT)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per text that sums up its runs, with checksums of all runs and of the collapsed text.

    start, length, period and exponent_milli (thousandths of length / period)
    describe the run with most repeats, the first of several; they are null in a
    text without runs. See :func:`find_runs` for odd rows.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    rows = find_runs(docs).withColumn("best", best)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
