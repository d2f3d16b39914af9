"""Reports that stay current while deliveries of the clean table arrive.

Sums, counts, first rows and months of the reports can be added up. So each delivery is reduced to
its counts by species and month and by day, which are added to the stored counts of all
earlier ones; their rows are never read again. Every delivery leaves its own state in a
new folder, from which the next one goes on, also after a lost run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import reports, seasonal


def _stored_months(spark: SparkSession, state: str) -> DataFrame:
    """The monthly counts of ``state``. Older states count each year on its own, which is then the first and last one."""
    months = spark.read.parquet(f"{state}/months")
    return months.withColumns({"_y0": F.col("_y"), "_y1": F.col("_y")}).drop("_y") if "_y" in months.columns else months


def add_delivery(delivery: DataFrame, state: str, earlier: str | None = None) -> None:
    """Write to the new folder ``state`` the counts of ``delivery`` and of the ``earlier`` state together."""
    # ``_new`` counts the rows of this delivery alone.
    months, days = reports.species_months(delivery).withColumn("_new", F.col("_n")), reports.daily_totals(delivery)
    if earlier:
        spark = delivery.sparkSession
        months = reports.merged_months(months.unionByName(_stored_months(spark, earlier).withColumn("_new", F.lit(0).cast("long"))))
        days = days.unionByName(spark.read.parquet(f"{earlier}/days")).groupBy("date", "year").agg(
            *(F.sum(c).alias(c) for c in ("daily_obs_count", "daily_ind_count"))).select(*days.columns)
    months.write.parquet(f"{state}/months")
    days.write.parquet(f"{state}/days")


def species_statistics(spark: SparkSession, state: str) -> DataFrame:
    """The statistics of every species over all deliveries up to ``state``."""
    return reports.statistics_of_months(_stored_months(spark, state))


def daily_totals(spark: SparkSession, state: str) -> DataFrame:
    """Sightings and individuals per date over all deliveries up to ``state``."""
    return spark.read.parquet(f"{state}/days")


def seasonal_profile(spark: SparkSession, state: str, w: int = 7) -> DataFrame:
    """The seasonal profile over all deliveries up to ``state``."""
    return seasonal.profile_of_days(daily_totals(spark, state), w)


def report_deliveries(spark: SparkSession, deliveries: list[tuple[int, DataFrame]], output: str) -> DataFrame:
    """Take in deliveries in turn; returns the statistics, after each one, of the species it holds.

    The states go to folders below ``output``, as do the ``daily_totals`` and the ``seasonal_profile``
    after the last delivery.
    """
    state, rows = None, []
    for number, delivery in deliveries:
        earlier, state = state, f"{output}/state-{number}"
        add_delivery(delivery, state, earlier)
        arrived = _stored_months(spark, state).where("_new > 0").groupBy(F.col("Navn").alias("arrived")).agg(
            F.sum("_new").alias("new_observations"))
        current = species_statistics(spark, state)
        rows.append(current.join(arrived, F.col("Navn").eqNullSafe(F.col("arrived"))).select(
            F.lit(number).alias("delivery"), "Navn", "new_observations", *(c for c in current.columns if c != "Navn")))
    if state is None:
        raise ValueError("no delivery to report on")
    daily_totals(spark, state).write.parquet(f"{output}/daily_totals")
    seasonal_profile(spark, state).write.parquet(f"{output}/seasonal_profile")
    stacked = rows[0]
    for more in rows[1:]:
        stacked = stacked.unionByName(more)
    return stacked
