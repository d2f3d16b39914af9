"""Readers for the stored tables of a data set folder.

A data set folder holds one Parquet table per name: ``observations`` (the raw
export), ``taxon_payloads`` (stored taxonomy documents),
``conservation_criteria``, ``ecosystem_pages`` (downloaded polygon pages) and
``name_fixes`` (supplied Norwegian names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a data set folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "observations")


def taxon_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxon_payloads")


def conservation_criteria(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "conservation_criteria")


def ecosystem_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ecosystem_pages")


def name_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_fixes")
