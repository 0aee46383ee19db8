"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, shiftright

MAX_PUSHED_KEYS = 1000

_BLOCK_BITS = 12
_MAX_BLOCKS = 10_000
_MAX_RANGES = 64


def _hide_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap each key in a no-op expression so the planner cannot infer its partitioning."""
    return df.withColumns({key: expr(f"greatest(`{key}`, `{key}`)") for key in keys})


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a lookup table with few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough; otherwise adaptive query execution (AQE)
    splits a hot key across tasks. AQE skips the split if it would break a partitioning shared with
    an adjacent operator, such as an aggregate on the same key. Hiding the partitioning both before
    and after the join keeps it eligible for skew optimization.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _hide_partitioning(
        df.join(_hide_partitioning(lookup_df, keys), keys, how), keys
    )


def lookup_optional(
    df: DataFrame, lookup_df: DataFrame, column: str, *extra_keys: str
) -> DataFrame:
    """Perform a left :func:`lookup` on a frequently null ``column`` and any ``extra_keys``.

    Rows with a null ``column`` bypass the join, since they never match and would be shuffled to
    one task. ``df`` is read twice, so it should be cheap to read.
    """
    is_null = isnull(column)
    joined = lookup(df.filter(~is_null), lookup_df, [column, *extra_keys], "left")
    return union_all([joined, df.filter(is_null)])


def flag_matches(
    df: DataFrame, column: str, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether ``column`` is in ``keys``, a single column of distinct values."""
    flagged = lookup(
        df, keys.toDF(column).withColumn(flag_col, lit(True)), column, "left"
    )
    return flagged.select(*df.columns, isnotnull(flag_col).alias(flag_col))


def filter_by_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is in ``keys``, a single column of distinct integers.

    Up to ``MAX_PUSHED_KEYS`` keys are pushed down to the Parquet reader as a predicate, enabling
    data skipping on a clustered table. Larger key sets fall back to a semi join.
    """
    key_rows = keys.take(MAX_PUSHED_KEYS + 1)
    if len(key_rows) > MAX_PUSHED_KEYS:
        return lookup(df, keys.toDF(column), column, "left_semi")
    in_list = ", ".join(f"{key:d}L" for (key,) in key_rows)
    return df.filter(f"`{column}` IN ({in_list})" if key_rows else "false")


def filter_by_key_ranges(
    df: DataFrame, column: str, batch: DataFrame, margin: int = 0
) -> DataFrame:
    """Filter ``df`` to a few ranges of an integer ``column`` that cover all keys in ``batch``.

    The ranges are padded by ``margin`` and pushed down to the Parquet reader, so an outlier key
    adds only its neighbourhood to the scan rather than the whole gap. No filter is applied if the
    keys occupy more than ``_MAX_BLOCKS`` blocks.
    """
    block_id = shiftright(column, max(_BLOCK_BITS, margin.bit_length()))
    blocks = batch.dropna(subset=column).groupBy(block_id)
    block_ranges = sorted(
        blocks.agg(F.min(column), F.max(column)).take(_MAX_BLOCKS + 1)
    )
    if not 0 < len(block_ranges) <= _MAX_BLOCKS:
        return df if block_ranges else df.limit(0)
    _, min_keys, max_keys = zip(*block_ranges)
    gaps = sorted(zip(max_keys, min_keys[1:]), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    bounds = sorted(
        [min_keys[0], max_keys[-1], *(bound for gap in gaps for bound in gap)]
    )
    predicates = (
        col(column).between(lo - margin, hi + margin)
        for lo, hi in zip(bounds[::2], bounds[1::2])
    )
    return df.filter(reduce(or_, predicates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
