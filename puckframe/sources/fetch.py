"""Download game documents by id, one request per id, recording failures.

The id table is spread over tasks by a hash of the id, and each task fetches
its ids one after another with a timeout and a few retries.  A failed
request becomes a row with its status and error instead of failing the job,
so one bad id never stops a run, and the next run of ``missing_games`` asks
for exactly the ids still without a valid document.

The URL is ``url_template.format(game_id=...)``: an ``https://`` address of
the league's game-feed service, or a ``file://`` mirror of stored documents.
Successful bodies are parsed with the declared document schema into rows
shaped like the stored ``game_feeds`` table.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puckframe.sources import schemas

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_S = 10.0
RETRIES = 2
BACKOFF_S = 1.0
#: Documents that a task holds before it hands them on.
HELD_DOCUMENTS = 8

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def _get(url: str, timeout_s: float, retries: int) -> tuple[int | None, str | None, str | None, int]:
    """(status, body, error, attempts) of one request; server errors and timeouts are retried."""
    import urllib.error
    import urllib.request

    attempts = 0
    while True:
        attempts += 1
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                status = getattr(resp, "status", None) or 200
                return int(status), resp.read().decode("utf-8"), None, attempts
        except urllib.error.HTTPError as err:
            if err.code < 500 or attempts > retries:
                return int(err.code), None, f"HTTP {err.code}: {err.reason}", attempts
        except (urllib.error.URLError, OSError, ValueError) as err:
            reason = getattr(err, "reason", err)
            if isinstance(reason, FileNotFoundError) or isinstance(err, ValueError) or attempts > retries:
                return None, None, f"{type(err).__name__}: {reason}", attempts
        time.sleep(BACKOFF_S * attempts)


def fetched_batches(game_ids: list[int], url_template: str, timeout_s: float = TIMEOUT_S, retries: int = RETRIES) -> Iterator[pd.DataFrame]:
    """Request the ids one after another; each frame holds at most ``HELD_DOCUMENTS`` results."""
    for begin in range(0, len(game_ids), HELD_DOCUMENTS):
        out = []
        for gid in game_ids[begin : begin + HELD_DOCUMENTS]:
            url = url_template.format(game_id=int(gid))
            status, body, error, attempts = _get(url, timeout_s, retries)
            out.append((int(gid), url, status, body, error, attempts, pd.Timestamp.now(tz="UTC").tz_localize(None)))
        yield pd.DataFrame(out, columns=[f.name for f in FETCH_SCHEMA.fields]).astype({"status": "Int32"})


def fetch_documents(
    ids: DataFrame,
    url_template: str,
    id_col: str = "game_id",
    partitions: int | None = None,
    timeout_s: float = TIMEOUT_S,
    retries: int = RETRIES,
) -> DataFrame:
    """One row per distinct id: ``game_id, url, status, body, error, attempts, fetched_at``."""
    n = partitions or ids.sparkSession.sparkContext.defaultParallelism

    def run(batches):
        for pdf in batches:
            yield from fetched_batches(pdf["game_id"].tolist(), url_template, timeout_s, retries)

    distinct = ids.select(F.col(id_col).cast("bigint").alias("game_id")).distinct()
    return distinct.repartition(n, "game_id").mapInPandas(run, FETCH_SCHEMA)


def _parsed(fetched: DataFrame) -> DataFrame:
    """Add ``d``, the body parsed as a document; ``_ok`` when it is a whole JSON document."""
    opts = {"columnNameOfCorruptRecord": schemas.CORRUPT_FIELD, "mode": "PERMISSIVE"}
    d = F.from_json("body", schemas.POLL_BODY_SCHEMA, opts)
    ok = (
        (F.col("status") == 200)
        & F.col("body").isNotNull()
        & F.col("d").isNotNull()
        & F.col(f"d.{schemas.CORRUPT_FIELD}").isNull()
    )
    return fetched.withColumn("d", d).withColumn("_ok", F.coalesce(ok, F.lit(False)))


def fetched_documents(fetched: DataFrame) -> DataFrame:
    """Whole JSON bodies of successful requests as stored documents (the ``game_feeds`` columns).

    A body without its own id (a not-found payload) takes the requested id.
    Validation is left to ingest, which quarantines not-found payloads and
    incomplete games like any stored document.
    """
    parsed = _parsed(fetched).where(F.col("_ok")).withColumn(
        "d", F.col("d").withField("gamePk", F.coalesce(F.col("d.gamePk"), F.col("game_id")))
    )
    return parsed.select("d.*", "fetched_at").drop(schemas.CORRUPT_FIELD)


def fetch_failures(fetched: DataFrame) -> DataFrame:
    """Requests that gave no whole document, with their status and error."""
    bad = _parsed(fetched).where(~F.col("_ok"))
    error = F.coalesce(F.col("error"), F.lit("body is not a whole JSON document"))
    return bad.select("game_id", "url", "status", error.alias("error"), "attempts")
