"""Skew-tolerant running aggregates and ranking within groups.

A plain window sends each group to one task. Here the rows are instead range-partitioned by group
and sort key into equally sized partitions (``_slice``), so a large group spans many partitions.
Each partition is aggregated independently, then merged with the carry-over from the same group's
earlier partitions. Only the first group in a partition can have a carry-over, so there is at most
one such value per partition, regardless of the number of rows and groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from mortise.sources.scratch import materialize

SortKey = Sequence[str | Column]


def _with_running_aggregate(
    rows: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    order_by: SortKey,
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = materialize(
        rows.withColumn(name, value)
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_slice", spark_partition_id())
    )
    local_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_aggregate = aggregate(name).over(local_window).alias(name)
    other_columns = [column for column in rows.columns if column != name]
    if len(partitioned.inputFiles()) <= 1:
        # All rows fit in one partition, so there is no carry-over.
        return partitioned.select(*other_columns, local_aggregate)

    # Wrap the group columns in a struct to make the join null-safe.
    join_key = struct("_slice", *group_by).alias("_piece")
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        partitioned.groupBy("_slice", *group_by)
        .agg(aggregate(name).alias(name))
        .select(join_key, aggregate(name).over(preceding_window).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    # Give each range its own task. Hash partitioning would colocate ranges of a skewed group.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        partitioned.repartitionById(num_partitions, col("_slice"))
        .select(*other_columns, join_key, local_aggregate)
        .join(broadcast(carry_over), "_piece", "left")  # at most one row per partition
        .select(*other_columns, merge(col(name), col("_carried")).alias(name))
    )


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


def running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    order_by: SortKey,
) -> DataFrame:
    """Add ``name``: the running sum of ``value`` within each group, including the current row.

    ``order_by`` should be unique within a group, since range partitioning cannot split equal keys.
    """
    return _with_running_aggregate(
        rows, name, value, group_by, order_by, F.sum, _null_safe_add
    )


def running_min(
    rows: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    order_by: SortKey,
) -> DataFrame:
    """Add ``name``: the running minimum of ``value``, ignoring nulls; see :func:`running_sum`."""
    return _with_running_aggregate(rows, name, value, group_by, order_by, F.min, least)


def running_max(
    rows: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    order_by: SortKey,
) -> DataFrame:
    """Add ``name``: the running maximum of ``value``, ignoring nulls; see :func:`running_sum`."""
    return _with_running_aggregate(
        rows, name, value, group_by, order_by, F.max, greatest
    )


def with_row_number(
    rows: DataFrame, group_by: Sequence[str], order_by: SortKey, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = running_sum(rows, name, lit(1), group_by, order_by)
    return numbered.withColumn(name, col(name).cast("int"))


def sort_survivors(rows: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort the output of an expensive scan without recomputing it.

    A global sort reads its input twice, first to sample it. Adding a shuffle before the sort makes
    the scan run only once.
    """
    return rows.hint("rebalance").orderBy(*order_by)


def rounded_for_ranking(value: str, decimals: int) -> Column:
    """Return an integer sort key for a non-negative ``value`` rounded to ``decimals`` places.

    Spark's ``round`` converts via a decimal string, which would cost more than the sort itself.
    """
    return expr(f"floor({value} * 1e{decimals} + 0.5D)")


def top_k_per_group(
    rows: DataFrame,
    k: int,
    group_by: Sequence[str],
    order_by: SortKey,
    name: str = "position",
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1.

    No range partitioning is needed: Spark limits each group to ``k`` rows per task before the
    shuffle, for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(col(name) <= k)
