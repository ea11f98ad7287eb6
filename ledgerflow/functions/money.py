"""Money arithmetic on DECIMAL(15,2) with truncation toward zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import MONEY

# Widest decimal used for intermediate money values before the final cut.
WIDE = "decimal(38,10)"


def truncate_money(x: Column) -> Column:
    """Cut a decimal to 2 places toward zero (19.999 -> 19.99, -19.999 -> -19.99)."""
    return F.when(x >= 0, F.floor(x, 2)).otherwise(F.ceil(x, 2)).try_cast(MONEY)


def money_from_base64(text: Column) -> Column:
    """Decode base64 of a big-endian two's-complement unscaled value at scale 2.

    Longer values may only repeat their sign in the leading bytes. Text that is
    not base64, and values too large for money, give NULL.
    """
    digits = F.hex(F.try_to_binary(text, F.lit("base64")))
    low = F.substring(digits, -16, 16)
    n = F.least((F.octet_length(digits) / 2).cast("int"), F.lit(8))
    unsigned = F.conv(low, 16, 10).cast("decimal(38,0)")
    negative = digits.rlike("^[89A-F]")
    fits = (F.octet_length(digits) <= 16) | digits.rlike("^(00)+[0-7].{15}$|^(FF)+[89A-F].{15}$")
    spans = F.array(*[F.lit(str(256**size)).cast("decimal(38,0)") for size in range(1, 9)])
    span = F.when(n > 0, F.try_element_at(spans, n))
    unscaled = F.when(negative, unsigned - span).otherwise(unsigned)
    return F.when((n > 0) & fits, (unscaled / F.lit(100)).try_cast(MONEY))


def divide_money(amount: Column, count: Column) -> Column:
    """``amount / count`` cut toward zero to 2 places; 0 when count is 0.

    The division runs on whole cents with integral division, so no rounding
    step can push a value over the next cent.
    """
    cents = (amount * 100).cast("long")
    whole_cents = F.call_function("div", cents, count.cast("long"))
    return F.when(count != 0, (whole_cents.cast("decimal(20,0)") / 100).cast(MONEY)).otherwise(
        F.lit(0).cast(MONEY))


def line_revenue(price: Column, quantity: Column) -> Column:
    """Revenue of one item line: unit price times quantity (exact decimal)."""
    return price * quantity


def line_cost(cost_price: Column, quantity: Column) -> Column:
    """Cost of one item line: unit cost times quantity (exact decimal)."""
    return cost_price * quantity
