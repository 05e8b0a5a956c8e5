"""Helpers for summing monetary amounts independently of row order.

Amounts arrive as doubles in currency units, so summing them accumulates floating-point error.
Whole cents are integers, which doubles sum exactly up to 2**53. Unlike a decimal column, this
needs no per-row cast, preserves fractional cents, and cannot overflow on an extreme fare. Partial
sums in cents can be stored and re-aggregated; only the final total is converted to currency units.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, when

from meterlake.functions import ColumnOrName, as_column
from meterlake.functions.numbers import is_finite

# Amounts of this magnitude or greater are treated as meter errors.
AMOUNT_LIMIT = 1e9


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents, or null if non-finite. 1.005 becomes 100.5, not 100.4999."""
    amount = as_column(amount)
    micro_units = rint(amount * 1e6)
    cents = when(micro_units / 1e6 == amount, micro_units / 1e4).otherwise(amount * 100)
    return when(is_finite(amount), cents)


def whole_cents(amount: ColumnOrName) -> Column:
    """Convert to cents as a long, rounding half away from zero. Return null if unrepresentable."""
    cents = to_cents(amount)
    return (cents + signum(amount) * 0.5).try_cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Round cents half away from zero and convert to currency units. Return 0 for null input."""
    # Amounts have six decimal places of precision. Anything finer is floating-point error.
    rounded_cents = F.round(coalesce(as_column(cents), lit(0.0)), 4)
    return F.round(rounded_cents) / 100
