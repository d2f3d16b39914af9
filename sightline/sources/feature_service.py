"""Paged download of ecosystem features inside a search envelope.

The service is asked once for the feature count of the envelope; the pages are
then requested in parallel, one Spark task per group of page offsets, with the
request rate budget split over the tasks. A page that comes back short is read on
from where it stopped until its range is filled; a page that brings nothing new
fails the job rather than leaving a silent gap. A service may begin a page with
features it has sent before, which pushes others past the end of the page: all
features are kept, the ends of the pages are read again while features are missing,
and the job fails unless the distinct features equal the reported count. The pages
are written to a staging table in the shared folder, each feature once.

``count(envelope) -> int`` is called on the Spark driver; ``page(envelope, offset,
limit) -> str`` (a GeoJSON FeatureCollection) runs in the tasks and must be
picklable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.session import staging_path

PAGE_SCHEMA = T.StructType([
    T.StructField("page_offset", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("feature_total", T.LongType()),
    T.StructField("body", T.StringType()),
])


def download_pages(spark: SparkSession, envelope: tuple[float, float, float, float],
                   count: Callable[[tuple], int], page: Callable[[tuple, int, int], str], staging: str,
                   page_size: int = 2000, tasks: int = 8, requests_per_second: float = 10.0) -> DataFrame:
    """Download every feature of ``envelope`` (xmin, ymin, xmax, ymax) page by page.

    Returns the staged pages: ``page_offset``, ``fetched_at``, ``feature_total``, ``body``.
    """
    total = int(count(envelope))
    interval = float(tasks) / float(requests_per_second)
    box = tuple(float(v) for v in envelope)

    def fetch(batches):
        import datetime
        import json
        import time

        import pandas as pd

        last = 0.0
        for pdf in batches:
            rows = []
            for offset, want, whole in zip(pdf["page_offset"].tolist(), pdf["want"].tolist(), pdf["whole"].tolist()):
                features: dict = {}
                while len(features) < want:
                    wait = last + interval - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    got = json.loads(page(box, int(offset) + len(features), int(want) - len(features)))
                    before = len(features)
                    for f in got.get("features") or []:
                        features.setdefault(f["properties"]["OBJECTID"], f)
                    if len(features) == before:
                        if whole:
                            raise RuntimeError(f"page at offset {offset} stopped at {before} of {want} features")
                        break
                body = json.dumps({"features": list(features.values())})
                rows.append((int(offset), datetime.datetime.now(), total, body))
            yield pd.DataFrame(rows, columns=["page_offset", "fetched_at", "feature_total", "body"])

    received = staging_path(spark, "received-pages")

    def read(ranges: DataFrame) -> None:
        """Request ``(page_offset, want, whole)`` and add the answers to the received pages."""
        (ranges.repartition(int(tasks), "page_offset").mapInPandas(fetch, PAGE_SCHEMA)
         .write.mode("append").parquet(received))

    def features() -> DataFrame:
        found = spark.read.schema(PAGE_SCHEMA).parquet(received).select(
            "page_offset", "fetched_at", F.explode(F.from_json("body", "features array<string>").features).alias("feature"))
        return (found.groupBy(F.get_json_object("feature", "$.properties.OBJECTID").alias("id"))
                .agg(F.min_by(F.struct("page_offset", "fetched_at", "feature"), F.struct("page_offset", "fetched_at")).alias("f")))

    offsets = spark.range(0, total, int(page_size)).select(F.col("id").alias("page_offset"))
    size = F.least(F.lit(int(page_size)), F.lit(total) - F.col("page_offset"))
    read(offsets.select("page_offset", size.alias("want"), F.lit(True).alias("whole")))
    margin = 8
    while (distinct := features().count()) < total:
        if margin > page_size:
            raise RuntimeError(f"the service reported {total} features and sent {distinct}")
        margin = min(2 * margin, page_size) if margin < page_size else page_size + 1
        ends = F.greatest(F.col("page_offset") + size - margin, F.lit(0))
        read(offsets.select(ends.alias("page_offset"), F.lit(2 * margin).alias("want"), F.lit(False).alias("whole")))
    if distinct > total:
        raise RuntimeError(f"the service reported {total} features and sent {distinct}")
    start = '{"type":"FeatureCollection","crs":{"type":"name","properties":{"name":"EPSG:25833"}},"features":['
    # A page holds page_size features at most, or twice the margin at a page's end.
    (features().groupBy("f.page_offset").agg(
        F.max("f.fetched_at").alias("fetched_at"), F.lit(total).cast("long").alias("feature_total"),
        F.concat(F.lit(start), F.array_join(F.collect_list("f.feature"), ","), F.lit("]}")).alias("body"))
     .write.mode("errorifexists").parquet(staging))
    return spark.read.schema(PAGE_SCHEMA).parquet(staging)
