"""Mix the sources of a corpus to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole epochs of a source come first; the
rest of its budget goes to the documents with the smallest exponential keys,
each key divided by the document's quality weight (Efraimidis-Spirakis sampling),
summed up in key order until the budget is spent. Keys are hashes of the
document's id, so the same documents give the same mix. Everything runs on
built-in SQL functions, and running totals are split by ranges of keys, so a
source may hold any share of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.operators.ranking import dense_rank_within, running_totals
from puckframe.session import cut_lineage, read_table

#: Weights of the sources in code point order, repeating; documents without a source come last.
WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of the words of all documents.
SHARE = 1.5
#: No source gives more than this many times its words.
MOST_EPOCHS = 2
#: Words as a Java pattern between white space.
_SPACE = r"[ \t-\r]+"
#: A text has full variety once its distinct words reach this many times the root of all its words.
_FULL_VARIETY = 4.0
#: Even the worst document has this weight, so that every one can be drawn.
_LEAST_QUALITY = 0.01


def quality_weight(text: Column, words: Column) -> Column:
    """Weight of a text in (0, 1]: its share of letters times the variety of its words."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", "")) / F.greatest(F.length(text), F.lit(1))
    variety = F.size(F.array_distinct(words)) / (_FULL_VARIETY * F.sqrt(F.greatest(F.size(words), F.lit(1))))
    return F.greatest(F.lit(_LEAST_QUALITY), letters * F.least(F.lit(1.0), variety))


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents as column ``doc`` with size (words), quality and draw (the sampling key, then the id)."""
    words = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("body"))
    words = words.withColumn("words", F.filter(F.split("body", _SPACE), lambda w: w != ""))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc.doc_id")), 11) + 0.5) / float(1 << 53)
    # The one-row explode keeps the words from being split again for every later use.
    found = F.struct(F.size("words").cast("long").alias("size"), quality_weight(F.col("body"), F.col("words")).alias("quality"))
    rows = words.select("doc", F.explode(F.array(found)).alias("found")).select("doc", "found.size", "found.quality")
    return rows.withColumn("draw", F.struct((-F.log(uniform) / F.col("quality")).alias("key"), F.col("doc.doc_id").cast("long").alias("id")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source: source, source_size, target, before (words of all sources ahead of it).

    ``sizes`` has source and source_size. A source's target is its weight times a
    common level, or ``most_epochs`` times its size where that is less; the level
    is the one at which the targets add up to ``share`` of all words.
    """
    order = [F.col("source").asc_nulls_last()]
    placed = dense_rank_within(sizes, [], order, ["source"])
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("_rank") - 1) % len(weights)).cast("int"))
    placed = placed.select("source", "source_size", weight.alias("weight"), (most_epochs * F.col("source_size")).cast("double").alias("most"))
    placed = running_totals(placed, [], order, ["source"], ["source_size"])
    placed = placed.withColumn("full_at", F.col("most") / F.col("weight"))
    filled = cut_lineage(running_totals(placed, [], [F.col("full_at"), *order], ["full_at", "source"], ["most", "weight"]))
    whole = filled.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    # Sources fill up in the order of full_at; one is full if the level without it reaches that far.
    left = F.col("weights") - F.col("weight_cum") + F.col("weight")
    level = (share * F.col("words") - F.col("most_cum") + F.col("most")) / left
    filled = filled.join(F.broadcast(whole)).withColumn("full", F.col("full_at") <= level)
    open_part = filled.agg(F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).alias("spent"), F.sum(F.when(~F.col("full"), F.col("weight"))).alias("open"))
    common = (share * F.col("words") - F.col("spent")) / F.col("open")
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(F.col("most"), F.col("weight") * common))
    return filled.join(F.broadcast(open_part)).select("source", "source_size", target.alias("target"), (F.col("source_size_cum") - F.col("source_size")).alias("before"))


def plan_mix(rows: DataFrame, **shares) -> DataFrame:
    """What to take from each source: of_source, source_size, target, epochs, last_draw.

    ``rows`` has source, size and draw. Every document is taken ``epochs`` times,
    and once more if its draw is not above ``last_draw``.
    """
    sizes = cut_lineage(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = source_targets(sizes, **shares).withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = cut_lineage(targets.withColumnRenamed("source", "of_source"))
    summed = running_totals(rows, [], [F.col("source").asc_nulls_last(), F.col("draw")], ["source", "draw"], ["size"])
    drawn = summed.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    # The document that crosses the budget is taken if at least half of it fits.
    middle = F.col("size_cum") - F.col("before") - F.col("size") / 2
    drawn = drawn.where((F.col("size") > 0) & (middle <= F.col("target") - F.col("epochs") * F.col("source_size")))
    last = drawn.groupBy("source").agg(F.max("draw").alias("last_draw")).withColumnRenamed("source", "drawn_source")
    return targets.join(last, F.col("of_source").eqNullSafe(F.col("drawn_source")), "left").drop("drawn_source", "before")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the document) to rows with source and draw."""
    copies = F.col("epochs") + F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("copies", copies).drop("of_source", "epochs", "last_draw")


def _narrow(docs: DataFrame, seed: int) -> DataFrame:
    return cut_lineage(measured(docs.select("doc_id", "source", "text"), seed).select("doc.doc_id", "doc.source", "size", "quality", "draw"))


def mixed_documents(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns.

    Reads doc_id, source and text. Null sources form one source. Documents
    without words are taken in whole epochs only. Rows with equal source, id and
    text share one fate. An empty table gives an empty mix. ``shares`` are the
    arguments of :func:`source_targets`.
    """
    plan = cut_lineage(plan_mix(_narrow(docs, seed), **shares))
    rows = measured(docs, seed).select("doc", F.col("doc.source").alias("source"), "draw")
    repeated = with_copies(rows, plan).where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("doc.*")


def mix_report(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """How much of each document the mix takes: doc_id, source, size, quality, source_size, target, copies, taken.

    One row per document, whatever its columns hold; see :func:`mixed_documents`.
    """
    rows = _narrow(docs, seed)
    copies = with_copies(rows, plan_mix(rows, **shares)).withColumn("taken", F.col("copies") * F.col("size"))
    return copies.select("doc_id", "source", "size", "quality", "source_size", "target", "copies", "taken")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_report(read_table(spark, data_dir, "documents"))
