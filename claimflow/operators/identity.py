"""Member keys and member ids.

Dense ids number the distinct member keys 1..N in key order without sending
all keys to one partition: keys are range-partitioned and sorted, the result
is checkpointed so its partitioning is fixed, each partition's size is
counted, and an id is the partition's offset plus the row's position in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import checkpoint_dir


def distinct_keys(df: DataFrame, key: str = "dw_member_id") -> DataFrame:
    """Distinct values of ``key``, compared exactly."""
    return df.select(key).distinct()


def dense_ids(df: DataFrame, key: str = "dw_member_id", id_col: str = "int_member_id",
              partitions: int | None = None) -> DataFrame:
    """Each distinct non-NULL ``key`` with its rank 1..N in ascending byte order.

    Ids have no gaps and do not depend on the input's partitioning. The sorted
    keys are written to the session's checkpoint folder once, so every later
    use reads the same numbering and an executor loss does not renumber.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    if partitions:
        keys = keys.repartitionByRange(partitions, key)
    ordered = keys.orderBy(key).checkpoint(eager=True)
    part = F.spark_partition_id()
    positioned = ordered.select(
        key,
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_pos"))
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total of earlier partitions is a
    # window over a table as small as the partition count.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (positioned.join(F.broadcast(offsets), "_part")
            .select(key, (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(id_col)))


def unique_ids(df: DataFrame, key: str = "dw_member_id", id_col: str = "member_uid") -> DataFrame:
    """Each distinct ``key`` with a unique long; no order or density promised."""
    return (df.select(key).distinct()
              .select(key, F.monotonically_increasing_id().alias(id_col)))
