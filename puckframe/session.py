"""Session-level helpers: table locations and the shared work folder.

Jobs read input tables from a data folder given as an argument and write
their durable outputs under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  Nothing here
names a machine-local folder; callers that run without a cluster setting
(tests, notebooks) pass their own folder to :func:`ensure_shared_dir`.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored input table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet input table."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the cluster's table location
    (``spark.sql.warehouse.dir``) is used instead; both are settings of the
    cluster, never a folder chosen by this library.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get(WAREHOUSE_CONF)
    return value


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Return the shared folder, setting ``fallback`` only when none is set."""
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        value = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for durable job output under the shared folder."""
    return os.path.join(shared_dir(spark), "puckframe", *parts)


def dataset_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for durable output derived from the input tables in ``data_dir``.

    Outputs of different inputs live apart (the folder name is the input
    folder's name plus a hash of its full path), so upserts and appends
    merge only rows from the same source, and a rerun on the same input
    finds its own earlier output.
    """
    source = data_dir.rstrip("/")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source)) or "data"
    return output_dir(spark, "datasets", f"{name}-{tag}", *parts)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return output_dir(spark, "scratch", f"{purpose}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared folder and read it back.

    Used where later steps read a result more than once and a recomputation
    after a lost executor must see the same rows.  Unlike an RDD checkpoint,
    the rows are computed once (a reliable checkpoint computes them a second
    time to write them), and later reads prune columns and push filters down.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
