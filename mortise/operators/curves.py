"""Hilbert curve clustering for data skipping on two keys.

Sorting by one key gives no data skipping on another. In Hilbert order, consecutive rows cover a
narrow range of both keys, so a lookup by either reads on the order of ``sqrt(n)`` of ``n`` files.
The curve is computed over quantile ranks, making it insensitive to the keys' scales, gaps and skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, col, expr, get, lit, when

CURVE_BITS = 10


def _with_quantile_ranks(rows: DataFrame, axes: dict[str, str], bits: int) -> DataFrame:
    """Add a rank column per axis: the number of quantiles below the row's value, or 0 for null."""
    fractions = expr(
        f"array({', '.join(f'{n / 2**bits}D' for n in range(1, 2**bits))})"
    )
    boundaries = rows.agg(
        *(approx_percentile(column, fractions) for column in axes.values())
    ).first()
    for (rank_col, column), values in zip(axes.items(), boundaries):
        quantiles = expr(
            f"array({', '.join(f'{value:d}L' for value in values or [0])})"
        )
        rows = rows.withColumn(rank_col, lit(0))
        for step in (2**bit for bit in reversed(range(bits))):
            is_above = get(quantiles, col(rank_col) + (step - 1)) < col(column)
            rows = rows.withColumn(
                rank_col, col(rank_col) + when(is_above, step).otherwise(0)
            )
    return rows


def with_hilbert_index(
    rows: DataFrame, output_col: str, x: str, y: str, bits: int
) -> DataFrame:
    """Replace ``x`` and ``y``, both below ``2 ** bits``, with their Hilbert index."""
    rows = rows.withColumn(output_col, lit(0).cast("bigint"))
    for bit in reversed(range(bits)):
        x_bit, y_bit = (f"int(bit_get({axis}, {bit}))" for axis in (x, y))
        # In the two lower quadrants the curve is mirrored along one of the diagonals.
        mirrored = f"CASE WHEN {y_bit} = 1 THEN {{0}} WHEN {x_bit} = 1 THEN ~{{1}} ELSE {{1}} END"
        rows = rows.withColumns(
            {
                output_col: expr(f"4 * {output_col} + ((3 * {x_bit}) ^ {y_bit})"),
                x: expr(mirrored.format(x, y)),
                y: expr(mirrored.format(y, x)),
            }
        )
    return rows.drop(x, y)


def clustered_on_curve(
    rows: DataFrame, x: str, y: str, unique: str, n_files: int | None = None
) -> DataFrame:
    """Cluster rows so each output file covers a narrow range of integer columns ``x`` and ``y``.

    ``unique`` is a tiebreaker column that lets a skewed pair span multiple files. If ``n_files``
    is omitted, Spark chooses the number of files by data size. The input is read three times.
    """
    ranked = _with_quantile_ranks(rows, {"_x": x, "_y": y}, CURVE_BITS)
    indexed = with_hilbert_index(ranked, "_position", "_x", "_y", CURVE_BITS)
    sort_cols = ["_position", unique]
    partitioned = indexed.repartitionByRange(*filter(None, [n_files]), *sort_cols)
    return partitioned.sortWithinPartitions(*sort_cols).drop("_position")
