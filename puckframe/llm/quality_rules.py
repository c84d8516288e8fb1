"""Quality rules whose cutoffs adapt to each language and source.

Each document gets a few measures of its words and lines. Mergeable quantile
sketches summarise the measures of every language and source, and a document
fails where it lies far outside the middle half of its own group or of its
language, in which every source weighs alike. A source that is mostly junk thus
sets no limits of its own. Small groups only have their language's limits.
Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.session import cut_lineage, read_table

#: White space that separates words, as a Java character class.
SPACE = r" \t-\r"
MEASURES = ("symbol_share", "repeated_line_share", "repeated_word_share", "word_length")
#: A measure passes within this distance of the middle half, however narrow that is.
LEAST_SLACK = {"symbol_share": 0.04, "repeated_line_share": 0.35, "repeated_word_share": 0.3, "word_length": 1.0}
#: Otherwise within this many times the width of the middle half.
WIDTHS = 4.0
#: Groups of fewer documents use their language's limits alone.
LEAST_DOCUMENTS = 100
#: Sketch size: quantile ranks are off by about 0.3 %.
SKETCH_K = 1000
#: Each source adds its quantiles at these ranks to its language's sketch, however many documents it has.
RANKS = tuple((i + 0.5) / 100 for i in range(100))


def measured(docs: DataFrame) -> DataFrame:
    """The documents as column ``doc`` with their counts in column ``counts``.

    Counts: n_words, word_chars (code points in words), n_symbols, n_lines (with
    a word), n_dup_lines (equal to an earlier line), n_repeat_words (words in
    three-word windows that occur twice or more). A null text has none.
    """
    # Each step names what later steps use more than once, so that it is computed once.
    words = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("body"))
    words = words.withColumn("words", F.filter(F.split("body", f"[{SPACE}]+"), lambda w: w != ""))
    words = words.withColumn("lines", F.filter(F.split("body", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
    words = words.withColumn("windows", F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    words = words.withColumn("ordered", F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    same = lambda a, b: a["w"].eqNullSafe(b["w"])
    words = words.withColumn("places", F.sort_array(F.transform(F.filter("ordered", lambda x, k: same(x, F.get("ordered", k - 1)) | same(x, F.get("ordered", k + 1))), lambda x: x["i"])))
    covered = F.transform("places", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("places", k + 1) - p, F.lit(3))))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length("body") - F.length(F.regexp_replace("body", "[#*$%&|<>]+", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)),
    }
    # The one-row explode keeps later filters from being pushed into the steps above, which would repeat them for every word.
    return words.select("doc", F.explode(F.array(F.struct(*(c.cast("long").alias(name) for name, c in counts.items())))).alias("counts"))


def base_failed(counts: Column) -> Column:
    """Fixed rules: too short, or mostly repeated phrases."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def _measures(counts: Column) -> dict[str, Column]:
    share = lambda part, whole: counts[part] / F.greatest(counts[whole], F.lit(1))
    return {"symbol_share": share("n_symbols", "word_chars"), "repeated_line_share": share("n_dup_lines", "n_lines"), "repeated_word_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")}


def learn_limits(counted: DataFrame) -> DataFrame:
    """Limits for each language and source: lang, source, limits (struct of low and high by measure).

    Learns from all documents that pass the fixed rules. Null languages and
    sources are groups of their own.
    """
    passed = counted.where(~base_failed(F.col("counts"))).select(F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"), *(m.alias(name) for name, m in _measures(F.col("counts")).items()))
    sketches = cut_lineage(passed.groupBy("lang", "source").agg(F.count("*").alias("rows"), *(F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES)))
    quantiles = F.arrays_zip(*(F.kll_sketch_get_quantile_double(m, F.array(*map(F.lit, RANKS))).alias(m) for m in MEASURES))
    points = sketches.select("lang", quantiles.alias("points")).select("lang", F.inline("points").alias(*MEASURES))
    languages = points.groupBy("lang").agg(*(F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(f"lang_{m}") for m in MEASURES))
    both = sketches.alias("s").join(languages.withColumnRenamed("lang", "own"), F.col("lang").eqNullSafe(F.col("own")))

    def bounds(sketch: str, measure: str) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        slack = F.greatest(F.lit(LEAST_SLACK[measure]), WIDTHS * (high - low))
        return low - slack, high + slack

    def limits(measure: str) -> Column:
        (low, high), (lang_low, lang_high) = bounds(measure, measure), bounds(f"lang_{measure}", measure)
        large = F.col("rows") >= LEAST_DOCUMENTS
        # greatest and least skip nulls
        return F.struct(F.greatest(F.when(large, low), lang_low).alias("low"), F.least(F.when(large, high), lang_high).alias("high")).alias(measure)

    return cut_lineage(both.select("lang", "source", F.struct(*map(limits, MEASURES)).alias("limits")))


def judged(docs: DataFrame) -> DataFrame:
    """The documents as column ``doc`` with ``counts``, ``base_failed`` and ``kept``.

    Reads doc_id, text, lang and source; other columns stay inside ``doc``,
    whatever their names. A document without words fails the fixed rules.
    """
    limits = learn_limits(measured(docs.select("text", "lang", "source")))
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    same_group = F.col("doc.lang").eqNullSafe(F.col("of_lang")) & F.col("doc.source").eqNullSafe(F.col("of_source"))
    joined = measured(docs).join(limits, same_group, "left")
    inside = F.lit(True)
    for name, measure in _measures(F.col("counts")).items():
        inside &= measure.between(F.col(f"limits.{name}.low"), F.col(f"limits.{name}.high"))
    failed = base_failed(F.col("counts"))
    return joined.select("doc", "counts", failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(True))).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """Only the documents that pass, with their own columns."""
    return judged(docs).where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    rows = judged(read_table(spark, data_dir, "documents"))
    counts = [F.col(f"counts.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return rows.select(F.col("doc.doc_id").alias("doc_id"), *counts, "base_failed", "kept")
