"""Benchmark leaks, also with other numbers, names and units in the question.

Texts become templates: numbers, names and units turn into typed placeholders.
Five-word windows of the benchmark's templates are hash-joined with those of all
documents. Windows that match at one distance between document and item belong
to one copy. A window of it counts where its values are unchanged, or where each
stands for the value that mostly replaces it in the copy, as when a question was
asked again with new values. Everything runs on built-in SQL functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.session import cut_lineage, read_table

WINDOW = 5
#: A window needs this many plain words; placeholders alone say nothing.
LEAST_PLAIN = 3
#: Share of an item's windows, in percent, that a document must hold.
LEAST_COVERED_PCT = 80
#: Up to this many benchmark windows (some 100 MB) are sent to all executors; more are joined by shuffle.
BROADCAST_WINDOWS = 1_000_000

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
#: Words that name a unit after a number.
UNITS = ("mm", "cm", "m", "km", "inches", "inch", "feet", "foot", "miles", "mile", "g", "kg", "pounds", "pound", "ounces", "ml", "l", "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent", "degrees", "mph", "kmh")
#: Put before a capital letter where a sentence may begin.
_FIRST = "\x01"
_PUNCTUATION = ".,;:!?()[]{}\"'*_$€£%+-" + _FIRST
_MARKS = re.escape(_PUNCTUATION)


def _templates(texts: DataFrame, key: str) -> DataFrame:
    """Words and templates of each text: key, words, plain (placeholders, or the plain word in lower case).

    A capital letter marks a name. Where a sentence may begin, it can also be
    any other word, so a text with such places has two rows: one takes them for
    plain words, one for names.
    """
    # Whole texts are rewritten before they are split: a step for each word costs several times as much.
    # Each pattern starts with the rare character and looks back from there.
    template = F.regexp_replace("text", rf"\p{{Lu}}(?<=[^\s.!?:|]\s{{1,9}}[{_MARKS}]{{0,9}}\p{{Lu}})\S*", NAME)
    template = F.regexp_replace(template, rf"\p{{Lu}}(?<=(?:^|\s)[{_MARKS}]{{0,9}}\p{{Lu}})", f"{_FIRST}$0")
    template = F.regexp_replace(F.lower(template), rf"[0-9](?<=(?:^|\s)[{_MARKS}]{{0,9}}[0-9])\S*", NUMBER)
    template = F.regexp_replace(template, rf"{NUMBER}(\s+)(?:{'|'.join(UNITS)})(?=[{_MARKS}]*(?:\s|$))", f"{NUMBER}$1{UNIT}")
    template = F.regexp_replace(template, rf"[{_MARKS}](?<=(?:^|\s)[{_MARKS}])[{_MARKS}]*(?=\s|$)", "#")  # a word of marks alone stays a word
    both = texts.select(key, "text", template.alias("template"))
    both = both.select(key, "text", F.explode(F.array_distinct(F.array("template", F.regexp_replace("template", rf"{_FIRST}\S*", NAME)))).alias("template"))
    return both.select(key, _split(F.col("text")).alias("words"), _split(F.translate("template", _PUNCTUATION, "")).alias("plain"))


def _split(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), r"\s+")


def _windows(texts: DataFrame, key: str, with_words: bool = True) -> DataFrame:
    """Template windows of the texts: key, window (hash) and, if wanted, place, own (its words) and kinds (its template)."""
    hashed = _templates(texts, key).withColumn("hashes", F.transform("plain", lambda w: F.xxhash64(w)))
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))

    def window(first: Column, i: Column) -> Column:
        hash_ = F.xxhash64(first, *(F.get("hashes", i + k) for k in range(1, WINDOW)))
        return F.struct(i.alias("place"), hash_.alias("window"), F.slice("words", i + 1, WINDOW).alias("own"), F.slice("plain", i + 1, WINDOW).alias("kinds")) if with_words else hash_

    exploded = hashed.select(key, F.explode(F.transform(starts, window)).alias("window"))
    return exploded.select(key, "window.*") if with_words else exploded


def _lines(text: Column) -> Column:
    """The text in lower case with single spaces and without empty lines."""
    spaced = F.regexp_replace(F.lower(text), r"[^\S\n]+", " ")
    return F.btrim(F.regexp_replace(spaced, r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def find_lines(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (doc_id, item) where whole lines of the document are the item's text, apart from case and spacing."""
    items = items.select("item", _lines(F.col("text")).alias("lines")).where("lines <> ''")
    longest = F.array_max(F.transform(F.split("lines", "\n"), lambda line: F.struct(F.length(line), line.alias("line"))))
    items = items.withColumn("line", longest["line"])
    docs = docs.select("doc_id", _lines(F.col("text")).alias("text"))
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    candidates = cut_lineage(lines.join(items.select("item", "line"), "line").select("doc_id", "item").distinct())
    framed = lambda name: F.concat(F.lit("\n"), name, F.lit("\n"))
    return candidates.join(docs, "doc_id").join(items, "item").where(framed("text").contains(framed("lines"))).select("doc_id", "item").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, covered_pct, changed_values.

    One row for each pair. ``changed_values`` counts the item's values that the
    document replaced in one place or more. Items of fewer than five words, or
    mostly of placeholders, are found where they fill whole lines of a document
    unchanged. Null and empty texts hold nothing. Repeated rows of either table
    count once. Several texts under one item_id, or under none, are searched
    each; the one that is covered best is reported.
    """
    benchmark = cut_lineage(benchmark.select("item_id", "text").where("text IS NOT NULL").distinct().withColumn("item", F.xxhash64("item_id", "text")))
    items = _windows(benchmark, "item")
    slot = lambda word: word.isin(NUMBER, NAME, UNIT)
    items = items.withColumnsRenamed({"place": "item_place", "own": "item_own"})
    items = items.where(F.size(F.filter("kinds", lambda w: ~slot(w))) >= LEAST_PLAIN).dropDuplicates(["item", "item_place", "window"])
    items = cut_lineage(items)
    sizes = items.groupBy("item").agg(F.countDistinct("item_place").alias("windows"))
    small = items.count() <= BROADCAST_WINDOWS
    sent = F.broadcast if small else lambda frame: frame
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Most documents share no window with the benchmark; only the others need their words.
    touched = cut_lineage(_windows(docs, "doc_id", with_words=False).join(sent(items.select("window").distinct()), "window", "left_semi").select("doc_id").distinct())
    found = _windows(docs.join(touched, "doc_id", "left_semi"), "doc_id").drop("kinds").join(sent(items), "window")

    bare = lambda word: F.lower(F.btrim(word, F.lit(_PUNCTUATION)))
    slots = F.filter(F.transform("kinds", lambda kind, i: F.when(slot(kind), F.struct(bare(F.get("item_own", i)).alias("asked"), bare(F.get("own", i)).alias("found")))), lambda s: s.isNotNull())
    found = found.select("doc_id", "item", "item_place", (F.col("place") - F.col("item_place")).alias("shift"), slots.alias("slots"))
    copies = found.groupBy("doc_id", "item", "shift").agg(F.collect_set(F.struct("item_place", "slots")).alias("seen"))
    copies = copies.withColumn("all_slots", F.flatten(F.transform("seen", lambda w: w["slots"]))).withColumn("slots", F.array_distinct("all_slots"))
    votes = F.transform("slots", lambda s: F.struct(s["asked"].alias("asked"), F.size(F.filter("all_slots", lambda x: x == s)).alias("votes"), s["found"].alias("found")))
    copies = copies.withColumn("votes", votes)
    # A value that was replaced in several ways stands for the commonest one; unchanged values always count.
    stands = lambda s: (s["asked"] == s["found"]) | (F.array_max(F.filter("votes", lambda v: v["asked"] == s["asked"]))["found"] == s["found"])
    places = F.transform(F.filter("seen", lambda w: F.forall(w["slots"], stands)), lambda w: w["item_place"])
    changed = F.size(F.array_distinct(F.transform(F.filter("slots", lambda s: s["asked"] != s["found"]), lambda s: s["asked"])))
    copies = copies.select("doc_id", "item", places.alias("places"), changed.alias("changed"))
    pairs = copies.groupBy("doc_id", "item").agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("covered"), F.min("changed").alias("changed_values"))
    covered = (100 * F.col("covered") / F.col("windows")).alias("covered_pct")
    leaks = pairs.join(sizes, "item").where(100 * F.col("covered") >= LEAST_COVERED_PCT * F.col("windows")).select("doc_id", "item", covered, "changed_values")
    without_windows = cut_lineage(benchmark.join(sizes, "item", "left_anti"))
    if not without_windows.isEmpty():
        leaks = leaks.unionByName(find_lines(docs, without_windows).withColumns({"covered_pct": F.lit(100.0), "changed_values": F.lit(0)}))
    best = F.max_by(F.struct("covered_pct", "changed_values"), F.struct("covered_pct", -F.col("changed_values")))
    leaks = leaks.join(benchmark.select("item", "item_id"), "item").groupBy("doc_id", "item_id").agg(best.alias("best"))
    return leaks.select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    leaked = cut_lineage(find_leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold benchmark items, with the items."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
