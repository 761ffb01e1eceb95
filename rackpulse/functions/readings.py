"""Parse raw metric values into numbers that are safe to aggregate."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when

# A cast alone would also accept "1d", "0x1p3" and tab-padded text.
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_NON_FINITE_PATTERN = r"^ *+[+-]?(?i:nan|inf|infinity) *+\z"


def finite(number: Column) -> Column:
    """Return the number as a double, or null for NaN and infinities, which could otherwise exceed any threshold."""
    # Modulo infinity preserves finite values and maps infinities to NaN while referencing the input only once.
    return nanvl(number % math.inf, lit(None))


def parse_decimal(cell: Column) -> Column:
    """Parse a decimal string, with optional sign, decimal point and exponent, as a double."""
    return when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast("double"))


def reading(cell: Column) -> Column:
    """Parse the cell as a finite decimal number, or return null."""
    return finite(parse_decimal(cell))


def is_non_finite_string(cell: Column) -> Column:
    """Check whether the cell is nan, inf or infinity (case-insensitive, with an optional sign)."""
    return cell.rlike(_NON_FINITE_PATTERN)


def is_numeric_string(cell: Column) -> Column:
    """Check whether `parse_number` would return a value, without casting. Never returns null."""
    return cell.isNotNull() & (
        cell.rlike(_DECIMAL_PATTERN) | is_non_finite_string(cell)
    )


def parse_number(cell: Column) -> Column:
    """Parse the cell as a double, allowing NaN and infinities. Return null if it is not numeric."""
    non_finite = when(
        is_non_finite_string(cell), coalesce(cell.try_cast("double"), lit(math.nan))
    )
    return coalesce(parse_decimal(cell), non_finite)


def normalize_percent(number: Column) -> Column:
    """Normalize a percentage for the CPU and memory report: cast to float32, round to two decimals, null if not finite."""
    return finite(F.round(number.cast("float"), 2))


def exceeds_limit(score: Column, limit: float | Column) -> Column:
    """Compare after rounding to six decimals, so floating-point summation order across tasks cannot break a tie."""
    return F.round(score, 6) > limit
