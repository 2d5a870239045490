"""Global row numbering without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  Here rows
are range-partitioned on the sort key (balanced even when one key value is
very common, because the remaining sort columns split it), numbered within
each partition, and shifted by the row counts of the earlier partitions,
which form a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ``order`` over the whole table.

    ``order`` must be a total order (end it with a unique key); the
    partition-tagged rows are checkpointed so that both passes see the same
    partitioning even after an executor loss.
    """
    from wayfarer.plans.preprocess import materialize

    tagged = materialize(
        df.repartitionByRange(_partitions(df, partitions), *order).withColumn("__part", F.spark_partition_id())
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
    )
    within = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    return (
        tagged.withColumn("__rn", within)
        .join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__rn")).cast("int"))
        .drop("__part", "__rn", "__offset")
    )


def max_before(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = the largest ``value`` over all rows strictly before each row in
    ``order`` (NULL for the first row), without a single-partition window.

    Rows are range-partitioned on the order; each partition computes its own
    running maximum, and the maximum of all earlier partitions comes from a
    table with one row per partition.
    """
    from wayfarer.plans.preprocess import materialize

    tagged = materialize(
        df.repartitionByRange(_partitions(df, partitions), *order).withColumn("__part", F.spark_partition_id())
    )
    per_part = tagged.groupBy("__part").agg(F.max(value).alias("__pmax"))
    earlier = per_part.select(
        "__part", F.max("__pmax").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier")
    )
    inside = F.max(value).over(Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (
        tagged.withColumn("__inside", inside)
        .join(F.broadcast(earlier), "__part")
        .withColumn(name, F.greatest("__inside", "__earlier"))
        .drop("__part", "__inside", "__earlier")
    )
