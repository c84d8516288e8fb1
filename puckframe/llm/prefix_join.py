"""Exact n-gram Jaccard join with grouped prefixes, down to linked classes.

Two documents link when their sets of five-word shingles overlap by at least
the threshold. The join works in these steps:

1. Tasks hash their documents' words and shingles with NumPy and deal the
   shingles out by hash range. Each range counts in how many documents a
   shingle occurs and keeps those that occur more than once.
2. With shingles ordered from rare to common, two linked documents share one of
   their first ``n - ceil(threshold * n) + 1``. Shingles of a single document
   fill those places first, so most documents drop out here.
3. Documents with equal prefixes and sizes form one group. Groups are compared
   through shared prefix shingles, and their members are verified.
4. Members are first verified against the most typical member that shares a
   shingle with them. Only pairs that this leaves in different classes are
   enumerated, so a large family of copies costs as many checks as it has
   members. Pairs of classes that only share a common passage are told apart by
   small parity sketches, which bound from below by how many shingles two sets
   differ. Linked sets share many prefix shingles, so the commonest of those
   that two classes share need not be looked at. No link between two classes
   is lost.
5. The links inside each class are counted in blocks of bounded size, which
   return counts for their members and never write out pairs.

The documents must come from files or a checkpoint: a task that runs again must
see its rows in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puckframe.llm.components import smallest_reachable
from puckframe.llm.words import hashed_windows, hashed_words, mix, packed, range_edges, text_slices, unpacked
from puckframe.session import cut_lineage, read_table

#: Words that a task holds before it deals their shingles out.
CHUNK_WORDS = 1_000_000
#: Bytes of text whose words are found at a time.
SLICE_BYTES = 2_000_000
#: A sketch has this many 64-bit words. Bit i tells whether an odd number of the set's shingles fall on i.
SKETCH_WORDS = 8
#: A class is cut into blocks of about this many shingles, and this many sets, to count its links.
BLOCK_SHINGLES, BLOCK_SETS = 200_000, 1000
#: Shingles whose owners are compared in one matrix product.
BLOCK_COLUMNS = 4096

_DEALT = "bucket int, chunk long, keys binary, owners binary, counts binary, about binary"
_ABOUT = np.dtype([("doc_id", "<i8"), ("n", "<i8"), ("set1", "<i8"), ("set2", "<i8"), ("first", "?"), ("sketch", "<u8", SKETCH_WORDS)])
_SHINGLED = "doc_id long, n_shingles long, set1 long, set2 long, posted int, typical double, shared array<long>, sketch array<long>"


def linked_documents(docs: DataFrame, threshold_pct: int = 80, size: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, n_links.

    ``n_shingles`` is the number of distinct shingles; a text with fewer words
    counts as one shingle, and one without words (or null) has none and links
    with nothing. ``component_id`` is the smallest doc_id that links reach.
    ``n_links`` is the number of other documents that the document links with.
    Only the columns doc_id and text are read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_dealer(size, buckets), _DEALT)
    counted = dealt.groupBy("bucket").applyInArrow(_count_owners, _DEALT)
    shingled = cut_lineage(counted.groupBy("chunk").applyInArrow(_chooser(threshold_pct), _SHINGLED))

    kinds = shingled.where("n_shingles > 0").groupBy("set1", "set2").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"), F.max("posted").alias("posted"),
        F.max("typical").alias("typical"), F.first("shared", ignorenulls=True).alias("shared"),
        F.first("sketch", ignorenulls=True).alias("sketch"),
    )
    kinds = cut_lineage(kinds.withColumn("group_key", F.xxhash64("n", F.slice("shared", 1, F.col("posted")))))
    links = _links(kinds.where("posted > 0"), threshold_pct)
    reached = smallest_reachable(links)
    degree = _counted_links(kinds.join(reached, "id").select("id", "component_id", "n", "copies", "shared"), threshold_pct)
    classes = kinds.select("id", "set1", "set2", "copies").join(reached, "id", "left").join(degree, "id", "left").select(
        "set1", "set2", F.coalesce("component_id", "id").alias("component_id"), (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"))
    alone = shingled.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return shingled.where("n_shingles > 0").join(classes, ["set1", "set2"]).select("doc_id", "n_shingles", "component_id", "n_links").union(alone)


def _links(kinds: DataFrame, threshold_pct: int) -> DataFrame:
    """Verified links (a, b) between distinct shingle sets that join every class."""
    members = kinds.select("id", "n", "group_key", "typical", "shared", "sketch", F.slice("shared", 1, F.col("posted")).alias("prefix"))
    groups = members.groupBy("n", "group_key").agg(F.first("prefix").alias("prefix"), F.max(F.struct("typical", "id")).alias("best"))
    postings = groups.select("n", "group_key", "best", F.explode("prefix").alias("shingle"), _band(F.col("n")).alias("band"))

    leaders = postings.groupBy("shingle", "band").agg(F.max(F.struct("best.typical", "best.id", "n")).alias("leader"))
    leaders = leaders.select("shingle", "leader", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"))
    near = postings.join(leaders, ["shingle", "band"]).where(100 * F.least("n", "leader.n") >= threshold_pct * F.greatest("n", "leader.n"))
    chosen = near.groupBy("n", "group_key").agg(F.max("leader").alias("leader"))
    stars = members.select("id", "n", "group_key").join(chosen, ["n", "group_key"]).select(F.col("leader.id").alias("a"), F.col("id").alias("b"))
    first = cut_lineage(_verified(stars.where("a != b"), members, threshold_pct))
    reached = smallest_reachable(first)

    # What is left: groups that share a shingle but hold members of different classes.
    classed = cut_lineage(members.select("id", "n", "group_key", "sketch").join(reached, "id", "left").withColumn("class", F.coalesce("component_id", "id")).drop("component_id"))
    parts = classed.groupBy("n", "group_key", "class").agg(F.count("*").alias("members"))
    parts = cut_lineage(postings.select("shingle", "n", "group_key").join(parts, ["n", "group_key"]))
    mixed = parts.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    open_parts = parts.join(mixed.select("shingle"), "shingle", "left_semi")
    by_class = open_parts.groupBy("shingle", "class").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("groups"))
    # Bits that all members of a class have, and bits that any has.
    sketches = classed.groupBy("class").agg(*(f(F.col("sketch")[k]).alias(f"{name}{k}") for name, f in (("all", F.bit_and), ("any", F.bit_or)) for k in range(SKETCH_WORDS)))
    by_class = by_class.join(sketches, "class")
    left, right = (by_class.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in by_class.columns if c != "shingle")) for side in "ab")
    apart = sum(F.bit_count(_only("a", "b", k).bitwiseOR(_only("b", "a", k))) for k in range(SKETCH_WORDS))
    classes = left.join(right, "shingle").where(
        (F.col("class_a") < F.col("class_b")) & (100 * F.col("most_a") >= threshold_pct * F.col("least_b")) & (100 * F.col("most_b") >= threshold_pct * F.col("least_a"))
        & _may_link(apart, F.col("most_a") + F.col("most_b"), threshold_pct)
    )
    classes = _telling_shingles(classes, threshold_pct)
    left, right = (open_parts.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("class", "n", "group_key"))) for side in "ab")
    pairs = classes.join(left, ["shingle", "class_a"]).join(right, ["shingle", "class_b"]).where(_sizes_fit(threshold_pct))
    pairs = pairs.select("class_a", "n_a", "group_key_a", "class_b", "n_b", "group_key_b").distinct()
    left, right = (classed.select(*(F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "group_key", "class", "sketch"))) for side in "ab")
    apart = sum(F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH_WORDS))
    pairs = pairs.join(left, ["n_a", "group_key_a", "class_a"]).join(right, ["n_b", "group_key_b", "class_b"]).where(_may_link(apart, F.col("n_a") + F.col("n_b"), threshold_pct))
    return first.union(_verified(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), members, threshold_pct))


def _counted_links(members: DataFrame, threshold_pct: int) -> DataFrame:
    """For each set of a class, the number of documents with other sets that it links with: id, near."""
    sizes = members.groupBy("component_id").agg(F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    # Few classes have several blocks.
    members = members.join(F.broadcast(sizes.where("blocks > 1")), "component_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = members.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = members.select("id", "component_id", "n", "copies", "shared", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, n, copies, block = (table[c].to_numpy() for c in ("id", "n", "copies", "block"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        rows = np.repeat(np.arange(len(ids)), table["shared"].combine_chunks().value_lengths().to_numpy())
        _, columns, owners = np.unique(table["shared"].combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = owners[columns] > 1
        rows, columns = rows[common], (np.cumsum(owners > 1) - 1)[columns[common]]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        overlap = np.zeros((len(left), len(right)), np.int64)
        width = int(columns[-1]) + 1 if len(columns) else 0
        for begin in range(0, width, BLOCK_COLUMNS):
            i, j = np.searchsorted(columns, (begin, begin + BLOCK_COLUMNS))
            held = np.zeros((len(ids), min(BLOCK_COLUMNS, width - begin)), np.float32)
            held[rows[i:j], columns[i:j] - begin] = 1
            overlap += (held[left] @ held[right].T).astype(np.int64)
        linked = (100 + threshold_pct) * overlap >= threshold_pct * (n[left][:, None] + n[right])
        near = np.zeros(len(ids), np.int64)
        if low == high:
            np.fill_diagonal(linked, False)
        else:
            near[right] = copies[left] @ linked
        near[left] = linked @ copies[right]
        return pa.table({"id": ids, "near": near})

    return members.groupBy("component_id", "low", "high").applyInArrow(count, "id long, near long").groupBy("id").agg(F.sum("near").alias("near"))


def _telling_shingles(classes: DataFrame, threshold_pct: int) -> DataFrame:
    """For each pair of classes, enough of their common shingles to meet every linked pair of members.

    Sets of sizes m >= n that link share more than ``(n * t - m * t * t) / (1 + t)``
    shingles within their prefixes. Leaving out fewer than that many of the
    classes' common shingles leaves each linked pair at least one, so those
    that most groups hold are left out.
    """
    t = threshold_pct / 100
    shared = F.least(*(F.col(f"least_{x}") * t - F.col(f"most_{y}") * t * t for x, y in ("ab", "ba"))) / (1 + t)
    pair = Window.partitionBy("class_a", "class_b")
    # The small number keeps rounding errors on the safe side.
    least = F.min(F.greatest(F.floor(shared - 1e-6) + 1, F.lit(1))).over(pair)
    place = F.row_number().over(pair.orderBy(F.col("groups_a") * F.col("groups_b"), "shingle"))
    ranked = classes.select("shingle", "class_a", "class_b", place.alias("place"), (F.count("*").over(pair) - least + 1).alias("enough"))
    return ranked.where("place <= enough").select("shingle", "class_a", "class_b")


def _may_link(apart: F.Column, sizes: F.Column, threshold_pct: int) -> F.Column:
    """Whether sets of this total size can link when at least ``apart`` shingles are in only one of them."""
    return (100 + threshold_pct) * apart <= (100 - threshold_pct) * sizes


def _only(side: str, other: str, k: int) -> F.Column:
    """Bits of sketch word ``k`` that all members of one class have and none of the other."""
    return F.col(f"all{k}_{side}").bitwiseAND(F.bitwise_not(F.col(f"any{k}_{other}")))


def _band(n: F.Column) -> F.Column:
    """Sizes of one band differ by less than a quarter."""
    return F.floor(F.log(1.25, n))


def _sizes_fit(threshold_pct: int) -> F.Column:
    return 100 * F.least("n_a", "n_b") >= threshold_pct * F.greatest("n_a", "n_b")


def _verified(pairs: DataFrame, members: DataFrame, threshold_pct: int) -> DataFrame:
    """Those pairs (a, b) of sets whose overlap reaches the threshold."""
    left, right = (members.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("shared").alias(f"shared_{side}")) for side in "ab")
    both = pairs.join(left, "a").join(right, "b").where(_sizes_fit(threshold_pct))
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    return both.where((100 + threshold_pct) * common >= threshold_pct * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _dealer(size: int, buckets: int):
    """Task function: documents to rows of shingles by hash range, and a row about each chunk of documents."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, count = TaskContext.get().partitionId(), [], 0
        chunk = part << 32
        for batch in batches:
            for begin, end in text_slices(batch.column(1), SLICE_BYTES):
                words, first = hashed_words(batch.column(1)[begin:end])
                held.append((batch.column(0)[begin:end].to_numpy(zero_copy_only=False), words, np.diff(first)))
                count += len(words)
                if count >= CHUNK_WORDS:
                    yield from _deal_chunk(chunk, held, size, buckets)
                    chunk, held, count = chunk + 1, [], 0
        if held:
            yield from _deal_chunk(chunk, held, size, buckets)

    return deal


def _deal_chunk(chunk: int, held: list, size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    ids, words, lengths = (np.concatenate(x) for x in zip(*held, strict=True))
    if not len(ids):
        return
    owners = np.repeat(np.arange(len(ids), dtype=np.uint32), lengths)
    keys = hashed_windows(words, size)
    whole = owners[: len(keys)] == owners[len(owners) - len(keys) :]
    keys, owners_of_keys = keys[whole], owners[: len(keys)][whole]
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    begins = np.cumsum(lengths) - lengths
    few = [np.bitwise_xor.reduce(mix(words[begins[i] : begins[i] + lengths[i]] + np.arange(1, lengths[i] + 1, dtype=np.uint64))) for i in short]
    keys, owners = np.concatenate([keys, np.array(few, np.uint64)]), np.concatenate([owners_of_keys, short.astype(np.uint32)])

    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    order = np.lexsort((owners, keys)) if len(short) else slice(None)
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners = keys[new], owners[new]

    about = np.zeros(len(ids), _ABOUT)
    about["doc_id"], about["n"] = ids, np.bincount(owners, minlength=len(ids))
    by_owner = np.argsort(owners, kind="stable")
    ends = np.cumsum(about["n"])
    for name, salt in (("set1", 1), ("set2", 2)):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(keys[by_owner] + np.uint64(salt)), dtype=np.uint64)])
        about[name] = (sums[ends] - sums[ends - about["n"]]).view(np.int64)
    sketches = np.zeros(len(ids) * SKETCH_WORDS, np.uint64)
    places = owners * np.int64(SKETCH_WORDS) + ((keys >> np.uint64(6)) % np.uint64(SKETCH_WORDS)).astype(np.int64)
    np.bitwise_xor.at(sketches, places, np.uint64(1) << (keys & np.uint64(63)))
    about["sketch"] = sketches.reshape(-1, SKETCH_WORDS)
    _, firsts = np.unique(about[["set1", "set2"]], return_index=True)
    about["first"][firsts] = True
    sent = about["first"][owners]
    keys, owners = keys[sent], owners[sent]

    edges = range_edges(keys, buckets)
    rows = [(b, packed(keys[i:j]), owners[i:j].astype(np.uint16 if len(ids) <= 65536 else np.uint32).tobytes()) for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
    yield _dealt([(b, chunk, k, o, None, None) for b, k, o in rows] + [(chunk % buckets, chunk, None, None, None, about.tobytes())])


def _dealt(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    names = [x.split()[0] for x in _DEALT.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def _owners(planes: bytes, owners: bytes) -> np.ndarray:
    return np.frombuffer(owners, np.uint16 if len(owners) * 4 == len(planes) else np.uint32)


def _count_owners(table: pa.Table) -> pa.Table:
    """In one hash range: keep shingles of several documents, with their number of documents."""
    rows = table.to_pylist()
    dealt = [r for r in rows if r["keys"] is not None]
    out = [tuple(r.values()) for r in rows if r["keys"] is None]
    if dealt:
        each = [unpacked(r["keys"]) for r in dealt]
        keys = np.concatenate(each)
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        sizes = np.diff(np.append(begins, len(keys)))
        counts = np.empty(len(keys), np.uint32)
        counts[order] = np.repeat(sizes, sizes)
        begin = 0
        for r, own in zip(dealt, each, strict=True):
            count = counts[begin : begin + len(own)]
            begin += len(own)
            shared = count > 1
            if shared.any():
                owners = _owners(r["keys"], r["owners"])[shared].astype(np.uint32)
                out.append((r["bucket"], r["chunk"], packed(own[shared]), owners.tobytes(), count[shared].tobytes(), None))
    return pa.Table.from_batches([_dealt(out)])


def _chooser(threshold_pct: int):
    """Group function: a chunk's counted shingles to one row per document."""

    def choose(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        about = np.frombuffer(next(r["about"] for r in rows if r["about"] is not None), _ABOUT)
        dealt = [r for r in rows if r["keys"] is not None]
        keys = np.concatenate([unpacked(r["keys"]) for r in dealt] or [np.empty(0, np.uint64)])
        owners = np.concatenate([np.frombuffer(r["owners"], np.uint32) for r in dealt] or [np.empty(0, np.uint32)])
        counts = np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in dealt] or [np.empty(0, np.uint32)])
        shared = np.bincount(owners, minlength=len(about))
        least = (about["n"] * threshold_pct + 99) // 100
        posted = np.where(about["first"], np.clip(shared - least + 1, 0, shared), 0)
        typical = np.bincount(owners, weights=counts, minlength=len(about)) / np.maximum(about["n"], 1)
        kept = posted[owners] > 0
        order = np.flatnonzero(kept)
        order = order[np.lexsort((keys[order], counts[order], owners[order]))]
        sizes = np.where(posted > 0, shared, 0)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(keys[order].view(np.int64)), mask=pa.array(sizes == 0))
        sketches = pa.ListArray.from_arrays(
            pa.array(np.arange(len(about) + 1) * SKETCH_WORDS, pa.int32()), pa.array(np.ascontiguousarray(about["sketch"]).view(np.int64).ravel()), mask=pa.array(posted == 0))
        columns = [*(pa.array(about[c]) for c in ("doc_id", "n", "set1", "set2")), pa.array(posted, pa.int32()), pa.array(typical), lists, sketches]
        return pa.Table.from_arrays(columns, [x.split()[0] for x in _SHINGLED.split(", ")])

    return choose


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, n_shingles, component_id, n_links."""
    return linked_documents(read_table(spark, data_dir, "documents"))
