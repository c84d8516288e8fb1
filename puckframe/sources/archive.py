"""An archive of raw game documents: JSON Lines by game type and season.

A document's line is its JSON text, so equal documents have equal lines. Adding
documents compares how often each line is wanted with how often it is stored and
writes only what is missing: a rerun adds nothing, and a run that was cut off is
completed by the next one. Files already there are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from puckframe.functions import clock
from puckframe.session import path_exists
from puckframe.sources.feeds import NOT_FOUND_MESSAGE_NUMBER

#: Times keep their microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def archive_documents(docs: DataFrame, path: str) -> None:
    """Add the documents that the archive lacks, except answers that no game was found.

    Repeated and corrected documents of a game all stay, each as often as given.
    """
    spark = docs.sparkSession
    found = docs.where(~F.coalesce(F.col("messageNumber") == NOT_FOUND_MESSAGE_NUMBER, F.lit(False)))
    lines = found.select(
        clock.game_type_of("gamePk").alias("game_type"), clock.season_of("gamePk").alias("season"), F.to_json(F.struct(*docs.columns), JSON_OPTIONS).alias("value")
    )
    digest = F.sha2(F.col("value").cast("binary"), 256)
    wanted = lines.groupBy(digest.alias("digest")).agg(F.count("*").alias("n"), F.any_value("game_type").alias("game_type"), F.any_value("season").alias("season"), F.any_value("value").alias("value"))
    if path_exists(spark, path):
        stored = spark.read.option("recursiveFileLookup", "true").text(path).groupBy(digest.alias("digest")).agg(F.count("*").alias("n_stored"))
        wanted = wanted.join(stored, "digest", "left")
    else:
        wanted = wanted.withColumn("n_stored", F.lit(0))
    missing = F.col("n") - F.coalesce("n_stored", F.lit(0))
    copies = wanted.where(missing > 0).select("game_type", "season", "value", F.explode(F.sequence(F.lit(1), missing.cast("int")))).drop("col")
    copies.hint("rebalance", "game_type", "season").write.mode("append").partitionBy("game_type", "season").text(path)


def restored_documents(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All documents of an archive, with every value as it was given."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("recursiveFileLookup", "true").json(path)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Per document its game, plays, named players and characters of all play descriptions."""
    plays = F.col("liveData.plays.allPlays")
    total = lambda size: F.coalesce(F.aggregate(plays, F.lit(0).cast("bigint"), lambda n, play: n + F.coalesce(size(play), F.lit(0))), F.lit(0).cast("bigint"))
    return docs.select(
        F.col("gamePk").alias("game_id"),
        "fetched_at",
        clock.season_of("gamePk").alias("season"),
        clock.game_type_of("gamePk").alias("game_type"),
        total(lambda play: F.lit(1)).alias("n_plays"),
        total(lambda play: F.array_size(play["players"])).alias("n_players"),
        total(lambda play: F.char_length(play["result"]["description"])).alias("description_length"),
    )
