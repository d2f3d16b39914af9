"""Incremental staging of observation exports.

New export files dropped into a folder are picked up by a Structured Streaming file
source and appended to the Parquet staging table, each file once: the stream's
checkpoint (in the shared folder) records which files are done, so a restarted or
failed run resumes without duplicating rows. With the available-now trigger the
stream processes whatever has arrived and stops, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sightline.session import staging_path
from sightline.sources import tables


def stage_stream(rows: DataFrame, staging: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a streaming DataFrame to the Parquet table at ``staging``, with its source file."""
    writer = (
        rows.withColumn("source_file", F.col("_metadata.file_path"))
        .writeStream.format("parquet").option("path", staging).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def parquet_export_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet",
                          files_per_batch: int = 16) -> DataFrame:
    """A streaming read of Parquet export files in ``folder`` whose names match ``pattern``."""
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", pattern).parquet(folder)
    )


def observation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The observations of a data-set folder as a stream, stored as one file or as a folder of files."""
    stored = tables.observations(spark, folder)
    name = "observations.parquet"
    single = all(f.rstrip("/").endswith(f"/{name}") for f in stored.inputFiles())
    source, pattern = (folder, name) if single else (f"{folder.rstrip('/')}/{name}", "*.parquet")
    return parquet_export_stream(spark, source, stored.schema, pattern)


def export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the data set's observation export incrementally and return the staged rows.

    Runs the stream with the available-now trigger to completion, then reads the
    staged table (without the bookkeeping ``source_file`` column).
    """
    stored = tables.observations(spark, folder)
    staging = staging_path(spark, "export-stream")
    rows = observation_stream(spark, folder)
    query = stage_stream(rows, staging, staging + "-checkpoint")
    query.awaitTermination()
    return spark.read.schema(stored.schema).parquet(staging)


ALIEN_CATEGORIES = ["SE", "HI", "PH", "LO", "NK"]


def alien_species_watch(spark: SparkSession, folder: str) -> DataFrame:
    """When each alien species was first and last seen in each municipality, and how often.

    The sightings are read as a stream. Every batch adds its own summary to a stored table under
    its batch number, so a repeated batch replaces itself; the summaries add up to the answer
    whatever the order of arrival, and no state grows inside the stream.
    """
    rows = observation_stream(spark, folder).where(
        F.col("category").isin(*ALIEN_CATEGORIES) & F.col("dateTimeCollected").isNotNull()
        & F.col("validScientificName").isNotNull() & F.col("municipality").isNotNull())
    keys, day = ["municipality", "validScientificName"], F.to_date("dateTimeCollected")
    summaries = staging_path(spark, "alien-species")
    schema = "municipality string, validScientificName string, first_seen date, last_seen date, sightings long, batch long"

    def add(batch: DataFrame, number: int) -> None:
        found = batch.groupBy(*keys).agg(F.min(day).alias("first_seen"), F.max(day).alias("last_seen"), F.count(F.lit(1)).alias("sightings"))
        found.write.mode("overwrite").parquet(f"{summaries}/batch={number}")

    spark.createDataFrame([], schema).drop("batch").write.parquet(f"{summaries}/batch=-1")
    query = (rows.writeStream.foreachBatch(add).option("checkpointLocation", summaries + "-checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(summaries).groupBy(*keys).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings"))
