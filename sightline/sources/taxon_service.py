"""Fetching taxon documents from a remote taxonomy service into the stored snapshot.

The snapshot (one Parquet table of documents: ``scientificNameId``, ``fetched_at``,
``http_status``, ``body``) plays the part of a lookup cache shared by every run:
only ids it lacks are fetched. Fetching is spread over ``tasks`` Spark tasks with
``mapInPandas``; the request rate budget is split evenly over them. The transport
is any picklable callable ``transport(id) -> (http_status, body)``; it is called
once per id, and a failure (an exception, a non-200 status or an empty document)
is simply not stored.

The refresh runs in two rounds, species first, then the family and order
documents those species name. Fetched documents are appended to the snapshot
before they are used, so a run that stops part way resumes with the ids that are
still missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators import quality
from sightline.operators.taxonomy import snapshot_delta, unresolved_lookups
from sightline.session import checkpointed

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("scientificNameId", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

Transport = Callable[[int], tuple]


def fetch_documents(ids: DataFrame, transport: Transport, tasks: int = 8,
                    requests_per_second: float = 10.0) -> DataFrame:
    """One request per distinct ``scientificNameId`` of ``ids``, spread over ``tasks`` tasks.

    Each task keeps to ``requests_per_second / tasks`` requests per second, so all
    tasks together stay within the shared budget.
    """
    interval = float(tasks) / float(requests_per_second)

    def fetch(batches):
        import datetime
        import time

        import pandas as pd

        last = 0.0
        for pdf in batches:
            rows = []
            for i in pdf["scientificNameId"].tolist():
                wait = last + interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                try:
                    status, body = transport(int(i))
                except Exception:
                    status, body = None, None
                rows.append((int(i), datetime.datetime.now(), status, body))
            yield pd.DataFrame(rows, columns=["scientificNameId", "fetched_at", "http_status", "body"])

    return (
        ids.select(F.col("scientificNameId").cast("long")).distinct()
        .repartition(int(tasks), "scientificNameId")
        .mapInPandas(fetch, SNAPSHOT_SCHEMA)
    )


def successful(fetched: DataFrame) -> DataFrame:
    """Documents worth storing: status 200 and a non-empty JSON object."""
    body = F.col("body")
    keys = F.json_object_keys(body)
    return fetched.where((F.col("http_status") == 200) & body.isNotNull() & F.coalesce(F.size(keys) > 0, F.lit(False)))


def _append_missing(spark: SparkSession, observations: DataFrame, snapshot_path: str, role: str,
                    transport: Transport, tasks: int, requests_per_second: float) -> int:
    stored = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path)
    wanted = checkpointed(snapshot_delta(observations, stored).where(F.col("role") == role))
    n = wanted.count()
    if n:
        fetched = checkpointed(fetch_documents(wanted, transport, tasks, requests_per_second))
        successful(fetched).write.mode("append").parquet(snapshot_path)
    return n


def refresh_snapshot(spark: SparkSession, observations: DataFrame, snapshot_path: str, transport: Transport,
                     tasks: int = 8, requests_per_second: float = 10.0) -> DataFrame:
    """Fetch the species, then the parent documents the snapshot lacks, append them, and check.

    Raises :class:`~sightline.operators.quality.ContractError` naming up to ten ids whose
    lookup stays empty after the refresh. Returns the snapshot as stored.
    """
    if not _snapshot_exists(spark, snapshot_path):
        spark.createDataFrame([], SNAPSHOT_SCHEMA).write.mode("errorifexists").parquet(snapshot_path)
    _append_missing(spark, observations, snapshot_path, "species", transport, tasks, requests_per_second)
    _append_missing(spark, observations, snapshot_path, "parent", transport, tasks, requests_per_second)
    stored = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_path)
    failures = unresolved_lookups(observations, stored).orderBy("role", "scientificNameId")
    quality.raise_if_rows(failures, "taxon lookups stay empty (role, id, species needing it)")
    return stored


def _snapshot_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))
