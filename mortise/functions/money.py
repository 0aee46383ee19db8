"""Order line amounts in integer cents."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def line_amount(qty: str = "qty", price: str = "unit_price_cents") -> Column:
    """Return quantity times price as a 64-bit integer, or null if either is null."""
    return col(qty).cast("bigint") * col(price)


def line_amount_decimal(
    qty: Column | str = "qty", price: Column | str = "unit_price_cents"
) -> Column:
    """Return quantity times price as a decimal wide enough to never overflow.

    Use this for sums and downcast only the final result: a total that fits in 64 bits must not
    fail on an overflow in a partial sum, or in a line that a later join drops.
    """
    qty, price = (
        col(value) if isinstance(value, str) else value for value in (qty, price)
    )
    return qty.cast("decimal(10,0)") * price.cast("decimal(19,0)")
