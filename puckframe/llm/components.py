"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckframe.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b), the smallest id that each linked id can reach: (id, component_id).

    Alternates two star steps until every id points straight at the smallest
    id of its component: an id's larger neighbours are tied to its smallest
    neighbour, then its smaller neighbours are. Chains shrink by a factor at
    each step. An id that only links with itself, or a null, gives no row.
    """
    stars = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*")
        stars = cut_lineage(small.where("a != b").distinct())
        centres = stars.select(F.col("b").alias("a")).distinct()
        if stars.join(centres, "a", "left_semi").isEmpty() and stars.groupBy("a").count().where("count > 1").isEmpty():
            break
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(stars.select(F.col("b"), F.col("b")).distinct())
