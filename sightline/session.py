"""Session-level helpers: the shared checkpoint folder, size-checked broadcasts and
distributed zero-based row positions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Dimensions at or below this many rows are broadcast; larger ones use a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000

# monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``; staging tables go below it.

    Where it is unset, a folder below ``spark.sql.warehouse.dir`` is taken, which all executors
    of a session reach as well.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_sightline-{uuid.uuid4().hex}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one staged table of this run."""
    return f"{shared_dir(spark)}/sightline/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, cutting its lineage.

    Used for small intermediate results (a raster, a ranking) that several later
    steps read, so that they are computed once and survive lost executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking its size; larger tables are left to a shuffle join.

    ``bound`` is an optional stored table with at least as many rows as ``df`` (for
    example the raw table a dimension is derived from); counting it reads only file
    metadata, where counting ``df`` would run its whole plan.
    """
    if (bound if bound is not None else df).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add a zero-based position in ``order`` (which must be a total order) to ``df``.

    The table is range-partitioned and sorted by ``order`` and checkpointed to the
    shared folder, so that its partitions and their row order are fixed even when
    executors are lost and tasks rerun. A position is the row count of all earlier
    partitions (one row per partition, so the running sum is tiny) plus the row's
    index inside its own partition. No data passes through a single task.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    offsets = (
        tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("_part", "_offset")
    )
    mask = (1 << _PARTITION_SHIFT) - 1
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(mask))).cast("long"))
        .drop("_part", "_offset", "_mid")
    )
