"""Generated keys. They depend only on the data, so a retry hands out the same ones."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    explode,
    expr,
    get,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    shiftright,
)

from mortise.operators.joins import lookup, union_all
from mortise.sources.scratch import materialize

# monotonically_increasing_id() holds the partition above, and the row's place in it below, this
# bit.
_ROW_OFFSET_BITS = 33

# A generated document id: this prefix, an attempt number (6 hex digits) and a serial (16).
_ID_PREFIX = "ff"
_GENERATED_ID_PATTERN = rf"\A{_ID_PREFIX}([0-9a-f]{{6}})([0-9a-f]{{16}})\z"


def get_max_id(rows: DataFrame, key: str = "id") -> int:
    """Return the largest key in a table, or 0 if it is empty."""
    return rows.agg(F.max(key)).first()[0] or 0


def assign_ids(
    rows: DataFrame, after: int, order_by: Sequence[str | Column], name: str = "id"
) -> DataFrame:
    """Add consecutive ids from ``after + 1`` on, in the order of the unique key ``order_by``.

    The rows are sorted in ranges, and each range counts on from where the previous one ends. Only
    the sizes of the ranges, one number per partition, are collected.
    """
    placed = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    part = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(placed.groupBy(part).count().collect())
    firsts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    first_of_part = expr(f"array({', '.join(f'{after + first}L' for first in firsts)})")
    new_id = get(first_of_part, part) + col("_place") % 2**_ROW_OFFSET_BITS
    return placed.withColumn(name, new_id).drop("_place")


def _to_padded_hex(number: Column, digits: int) -> Column:
    return lpad(lower(F.hex(number)), digits, "0")


def object_id(serial: Column, attempt: Column | None = None) -> Column:
    """Return a 24-digit document id. Different serials give different ids; nothing is hashed."""
    attempt = lit(0) if attempt is None else attempt
    return concat(
        lit(_ID_PREFIX), _to_padded_hex(attempt, 6), _to_padded_hex(serial, 16)
    )


def assign_object_ids(
    rows: DataFrame, serial: str, stored: DataFrame | None = None
) -> DataFrame:
    """Fill each null ``_id`` with one made from the unique number ``serial``.

    If that id is already in use, in ``rows`` or in ``stored``, the row gets its lowest free attempt
    instead. No other row's id changes because of it.
    """
    in_use = union_all(
        part.select("_id") for part in (rows, stored) if part is not None
    )
    taken = in_use.filter(
        col("_id").startswith(_ID_PREFIX) & col("_id").rlike(_GENERATED_ID_PATTERN)
    )
    attempt = conv(regexp_extract("_id", _GENERATED_ID_PATTERN, 1), 16, 10).cast(
        "bigint"
    )
    # The lowest free attempt is either the first or follows a taken one.
    options = taken.select(
        regexp_extract("_id", _GENERATED_ID_PATTERN, 2).alias("_serial"),
        attempt.alias("_taken"),
        explode(array(lit(0), attempt, attempt + 1)).alias("_attempt"),
    )
    # As a table it is known to be small, which spares the documents a shuffle.
    lowest_free = materialize(
        options.groupBy("_serial", "_attempt")
        .agg(expr("bool_or(_attempt = _taken) AS _is_taken"))
        .filter("NOT _is_taken")
        .groupBy("_serial")
        .agg(F.min("_attempt").alias("_attempt"))
    )
    keyed = lookup(
        rows.withColumn("_serial", _to_padded_hex(col(serial), 16)),
        lowest_free,
        "_serial",
        "left",
    )
    generated = object_id(col(serial), coalesce("_attempt", lit(0)))
    return keyed.withColumn("_id", coalesce("_id", generated)).select(*rows.columns)
