"""Exact running totals over a global order, without a single-partition window.

A window ordered over a whole group puts the group in one task, and a group
here can be a model with a third of all scores.  Instead:

1. range-partition on (group, order) and note each row's partition number;
2. running sums per (partition, group), a window over a bounded share of rows;
3. per (partition, group) totals form a table whose size is the number of
   partitions times the groups touching them; a small window over it gives
   each partition's offset;
4. add the offsets back with a broadcast join of that small table.

Step 2's output is written to the shared folder so that steps 3 and 4 refer to
the same rows, even after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckframe.session import cut_lineage

PID = "_pid"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    order_names: list[str],
    sum_cols: list[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<c>_cum``: inclusive running sum of ``c`` within each group in ``order``.

    ``order`` holds the sort Columns (ascending or descending) and
    ``order_names`` the column names they sort on.  ``group_cols`` should
    have few distinct values (models, labels, features): the offset table
    has one row per partition and group and is broadcast.  Rows that tie on the
    whole order receive distinct running values in an arbitrary but fixed
    order; make the order unique when that matters.
    """
    n = num_partitions or _partitions(df)
    ranged = df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order).withColumn(PID, F.spark_partition_id())
    local_names = [f"_{c}_local" for c in sum_cols]
    so_far = Window.partitionBy(PID, *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = cut_lineage(
        ranged.select("*", *[F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).over(so_far).alias(name) for c, name in zip(sum_cols, local_names)])
    )
    totals = local.groupBy(PID, *group_cols).agg(
        *[F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"_{c}_total") for c in sum_cols]
    )
    w = Window.partitionBy(*group_cols).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(PID).alias("_o_pid"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        *[F.coalesce(F.sum(f"_{c}_total").over(w), F.lit(0.0)).alias(f"_{c}_offset") for c in sum_cols],
    )
    on = [F.col(PID) == F.col("_o_pid")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_cols]
    joined = local.join(F.broadcast(offsets), on, "inner")
    return joined.select(
        *df.columns,
        *[(F.col(name) + F.col(f"_{c}_offset")).alias(f"{c}_cum") for c, name in zip(sum_cols, local_names)],
    )


def dense_rank_within(
    df: DataFrame, group_cols: list[str], order: list[Column], order_names: list[str]
) -> DataFrame:
    """1-based position of each row within its group in ``order`` (``_rank``)."""
    ones = df.withColumn("_one", F.lit(1.0))
    ranked = running_totals(ones, group_cols, order, order_names, ["_one"])
    return ranked.withColumn("_rank", F.col("_one_cum").cast("long")).drop("_one", "_one_cum")


def last_so_far(df: DataFrame, value: str, order: list[str], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the latest ``value`` that is not null at or before each row in ``order``.

    Every range of rows carries its own values forward; what a range hands on to
    the later ones is one row for each range.
    """
    n = num_partitions or _partitions(df)
    ranged = df.repartitionByRange(n, *order).withColumn(PID, F.spark_partition_id())
    so_far = Window.partitionBy(PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = cut_lineage(ranged.withColumn("_last", F.last(value, ignorenulls=True).over(so_far)))
    ends = local.groupBy(PID).agg(F.max_by("_last", F.struct(*order)).alias("_end"))
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ends.select(PID, F.last("_end", ignorenulls=True).over(before).alias("_before"))
    return local.join(F.broadcast(handed_on), PID).select(*df.columns, F.coalesce("_last", "_before").alias(name))
