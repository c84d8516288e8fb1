"""Goal-rate tables and histograms behind the exploratory charts.

Every report is one aggregation over shot rows.  Histogram edges come from a
one-row (or one-row-per-group) min/max aggregate; the bin of each value is
then plain arithmetic, so no value list is gathered anywhere.  Bins follow
the equal-width rule of NumPy's ``histogram``: left-closed, the maximum in
the last bin, and an index corrected against the exact edge values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _is_goal_int() -> Column:
    return F.col("is_goal").cast("int")


def shot_type_breakdown(shots: DataFrame) -> DataFrame:
    """Shots (non-goals), goals and goal share per season and shot type, ranked by volume."""
    agg = (
        shots.where(F.col("shot_type").isNotNull())
        .groupBy("season", "shot_type")
        .agg(
            F.count_if(~F.col("is_goal")).alias("shots"),
            F.count_if(F.col("is_goal")).alias("goals"),
        )
        .withColumn("goal_rate", F.col("goals") / (F.col("shots") + F.col("goals")))
    )
    # After aggregation a season holds one row per shot type, so this window is small.
    w = Window.partitionBy("season").orderBy("shots", "goals", "shot_type")
    return agg.withColumn("rank", F.row_number().over(w)).select(
        "season", "shot_type", "shots", "goals", "goal_rate", "rank"
    )


def goal_rate_by_distance(shots: DataFrame, width: int = 1) -> DataFrame:
    """Goal rate per ``floor(shot_distance / width) * width`` bucket and season."""
    bucket = (F.floor(F.col("shot_distance") / width) * width).cast("int")
    return (
        shots.where(F.col("shot_distance").isNotNull())
        .groupBy("season", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"), F.avg(_is_goal_int()).alias("goal_rate"))
    )


def goal_rate_by_angle(shots: DataFrame) -> DataFrame:
    """Goal rate per whole degree of shot angle, all seasons together."""
    return (
        shots.where(F.col("shot_angle").isNotNull())
        .groupBy("shot_angle")
        .agg(F.count("*").alias("n"), F.avg(_is_goal_int()).alias("goal_rate"))
    )


def goal_rate_by_type_distance(shots: DataFrame, width: int = 3) -> DataFrame:
    """Goal rate for each shot type by distance bucket in each season, empty cells as 0.

    The dense grid per season pairs the season's shot types with its buckets;
    both lists are bounded by the domain (a handful of shot types, a few
    dozen buckets), so they are gathered per season and exploded.
    """
    bucket = (F.floor(F.col("shot_distance") / width) * width).cast("int")
    rows = shots.where(F.col("shot_type").isNotNull() & F.col("shot_distance").isNotNull()).select(
        "season", "shot_type", bucket.alias("bucket"), _is_goal_int().alias("g")
    )
    cells = rows.groupBy("season", "shot_type", "bucket").agg(
        F.count("*").alias("n"), F.sum("g").alias("goals")
    )
    domains = cells.groupBy("season").agg(
        F.collect_set("shot_type").alias("types"), F.collect_set("bucket").alias("buckets")
    )
    grid = domains.select(
        "season", F.explode("types").alias("shot_type"), "buckets"
    ).select("season", "shot_type", F.explode("buckets").alias("bucket"))
    return grid.join(cells, ["season", "shot_type", "bucket"], "left").select(
        "season",
        "shot_type",
        "bucket",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("goals") / F.col("n"), F.lit(0.0)).alias("goal_rate"),
    )


def _edges(values: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Histogram range per group: min and max, widened by 0.5 when they are equal."""
    stats = values.groupBy(*group_cols).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    equal = F.col("_lo") == F.col("_hi")
    return stats.select(
        *group_cols,
        F.when(equal, F.col("_lo") - 0.5).otherwise(F.col("_lo")).cast("double").alias("lo"),
        F.when(equal, F.col("_hi") + 0.5).otherwise(F.col("_hi")).cast("double").alias("hi"),
    )


def edge(lo: Column, hi: Column, k: Column | int, n_bins: int) -> Column:
    """The k-th of ``n_bins + 1`` evenly spaced edges from lo to hi (the last is hi exactly)."""
    k = F.lit(k) if isinstance(k, int) else k
    return F.when(k == n_bins, hi).otherwise(lo + k * ((hi - lo) / n_bins))


def equal_width_bin(v: Column, lo: Column, hi: Column, n_bins: int) -> Column:
    """Bin index 0..n-1 of ``v`` in n equal-width left-closed bins from lo to hi."""
    raw = F.floor((v - lo) * (F.lit(float(n_bins)) / (hi - lo))).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1))
    down = F.when(v < edge(lo, hi, raw, n_bins), raw - 1).otherwise(raw)
    up = F.when((v >= edge(lo, hi, down + 1, n_bins)) & (down < n_bins - 1), down + 1).otherwise(
        down
    )
    return up


def shot_histogram(shots: DataFrame, n_bins: int = 50) -> DataFrame:
    """50 equal-width bins of distance and of angle, split by outcome."""
    long = shots.select(
        F.explode(
            F.array(
                F.struct(F.lit("distance").alias("feature"), F.col("shot_distance").cast("double").alias("value")),
                F.struct(F.lit("angle").alias("feature"), F.col("shot_angle").cast("double").alias("value")),
            )
        ).alias("f"),
        "is_goal",
    ).select("f.feature", "f.value", "is_goal").where(F.col("value").isNotNull())
    both = F.array(F.lit(True), F.lit(False))
    edges = _edges(long, ["feature"], "value")
    binned = long.join(F.broadcast(edges), "feature").withColumn(
        "bin", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), n_bins)
    )
    counts = binned.groupBy("feature", "bin", "is_goal").agg(F.count("*").alias("n"))
    dense = edges.select(
        "feature", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"),
    ).select("*", F.explode(both).alias("is_goal"))
    return dense.join(counts, ["feature", "bin", "is_goal"], "left").select(
        "feature",
        "bin",
        "is_goal",
        edge(F.col("lo"), F.col("hi"), F.col("bin"), n_bins).alias("lower"),
        edge(F.col("lo"), F.col("hi"), F.col("bin") + 1, n_bins).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def goal_distance_by_net(shots: DataFrame, n_bins: int = 50) -> DataFrame:
    """Histogram of goal distances with separate edges for empty and guarded nets."""
    goals = shots.where(F.col("is_goal") & F.col("shot_distance").isNotNull()).select(
        "empty_net", F.col("shot_distance").cast("double").alias("value")
    )
    edges = _edges(goals, ["empty_net"], "value")
    binned = goals.join(F.broadcast(edges), "empty_net").withColumn(
        "bin", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), n_bins)
    )
    counts = binned.groupBy("empty_net", "bin").agg(F.count("*").alias("n"))
    dense = edges.select(
        "empty_net", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin")
    )
    return dense.join(counts, ["empty_net", "bin"], "left").select(
        "empty_net",
        "bin",
        edge(F.col("lo"), F.col("hi"), F.col("bin"), n_bins).alias("lower"),
        edge(F.col("lo"), F.col("hi"), F.col("bin") + 1, n_bins).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def joint_histogram(shots: DataFrame, n_bins: int = 20) -> DataFrame:
    """Counts over a distance-by-angle grid of ``n_bins`` equal widths per axis."""
    pts = shots.where(F.col("shot_distance").isNotNull() & F.col("shot_angle").isNotNull()).select(
        F.col("shot_distance").cast("double").alias("d"), F.col("shot_angle").cast("double").alias("a")
    )
    stats = pts.agg(
        F.min("d").alias("dlo"), F.max("d").alias("dhi"), F.min("a").alias("alo"), F.max("a").alias("ahi")
    )

    def widen(lo: str, hi: str) -> list[Column]:
        eq = F.col(lo) == F.col(hi)
        return [
            F.when(eq, F.col(lo) - 0.5).otherwise(F.col(lo)).alias(lo),
            F.when(eq, F.col(hi) + 0.5).otherwise(F.col(hi)).alias(hi),
        ]

    bounds = stats.select(*widen("dlo", "dhi"), *widen("alo", "ahi"), F.lit(1).alias("_one"))
    # The bounds are one row: broadcast and joined on a constant key, nothing gathered on the driver.
    with_bounds = pts.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one")
    binned = with_bounds.select(
        equal_width_bin(F.col("d"), F.col("dlo"), F.col("dhi"), n_bins).alias("distance_bin"),
        equal_width_bin(F.col("a"), F.col("alo"), F.col("ahi"), n_bins).alias("angle_bin"),
    )
    counts = binned.groupBy("distance_bin", "angle_bin").agg(F.count("*").alias("n"))
    cells = pts.sparkSession.range(n_bins * n_bins).select(
        (F.col("id") / n_bins).cast("int").alias("distance_bin"),
        F.pmod(F.col("id"), F.lit(n_bins)).cast("int").alias("angle_bin"),
    )
    return cells.join(counts, ["distance_bin", "angle_bin"], "left").select(
        "distance_bin", "angle_bin", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
