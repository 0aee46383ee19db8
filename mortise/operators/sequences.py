"""Auto-increment ids from a counter that also advances when a higher explicit id is written.

Allocating an id maps the counter ``c`` to ``c + 1``, and writing the explicit id ``s`` maps it to
``max(c, s)``. Both are linear in the max-plus algebra, so after ``n`` allocations the counter is
``n`` plus the maximum offset of any explicit id from the allocation count at that point. This takes
two prefix scans and no sequential processing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, try_add, try_subtract

from mortise.operators.ordering import running_max, running_sum


def count_allocations(
    events: DataFrame, is_allocation: Column, counter_col: str, order_col: str
) -> DataFrame:
    """Add ``n_drawn``: the running count, per counter, of events matching ``is_allocation``."""
    return running_sum(
        events, "n_drawn", is_allocation.cast("int"), [counter_col], [order_col]
    )


def with_counter_values(
    events: DataFrame,
    output_col: str,
    start: Column,
    explicit_id: Column,
    counter_col: str,
    order_col: str,
) -> DataFrame:
    """Add ``output_col``: the counter value after each event, which is the id an allocation gets.

    ``events`` must come from :func:`count_allocations`. ``explicit_id`` is the id that an event
    advances the counter to, or null. The value is null if the counter overflows 64 bits.
    """
    offset = greatest(start, try_subtract(explicit_id, "n_drawn"))
    with_max_offset = running_max(
        events, output_col, offset, [counter_col], [order_col]
    )
    return with_max_offset.withColumn(output_col, try_add(output_col, "n_drawn"))
