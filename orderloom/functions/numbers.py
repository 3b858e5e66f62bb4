"""Numeric parsing and exact arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.datasets import AMOUNT_TYPE
from orderloom.functions.text import extract_full_match

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
NUMBER_PATTERN = _MANTISSA + r"(?:[eE][+-]?[0-9]++)?"
_DECIMAL_PATTERN = _MANTISSA + r"(?:[eE][+-]?[0-9]{1,3})?"

TOTAL_TYPE = "decimal(18,2)"


def to_number(text: Column | str) -> Column:
    """Parse a finite double or return null. A plain cast accepts ``NaN``, ``1d`` and ``0x1p3``."""
    return finite_or_null(extract_full_match(text, NUMBER_PATTERN).try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times 0 is NaN. Avoiding a conditional lets Spark evaluate the value only once.
    return F.nanvl(value + value * 0, F.lit(None))


def to_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer from forms such as ``3``, ``3.0`` and ``30e-1``, or return null."""
    value = to_number(text)
    is_integer = (value == F.rint(value)).cast("int")
    # Non-integers are divided by 0, which yields null without a conditional.
    return F.try_divide(value, is_integer).try_cast("int")


def to_amount(text: Column | str, unreadable: int | None = None) -> Column:
    """Parse an amount directly as a decimal, rounding to cents, half away from zero.

    Return ``unreadable`` for non-numeric text and null on overflow. Values with extreme
    exponents are parsed as doubles, since their decimal form can have millions of digits.
    """
    decimal_value = extract_full_match(text, _DECIMAL_PATTERN).try_cast(AMOUNT_TYPE)
    return F.coalesce(
        decimal_value,
        F.coalesce(to_number(text), F.lit(unreadable)).try_cast(AMOUNT_TYPE),
    )


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals by scaling, rounding half to even and scaling back."""
    scale = 10**places
    return F.rint(value * scale) / scale


def exact_ratio(numerator: Column, denominator: Column, result_type: str) -> Column:
    """Divide and round once, half away from zero. Return null on division by zero or overflow.

    Rounding Spark's decimal ``avg`` would round twice, since it is already rounded to six places.
    """
    return F.try_divide(numerator.cast("decimal(24,2)"), denominator).try_cast(
        result_type
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as an unrounded double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded half to even to two places, or null if ``denominator`` is 0."""
    return F.bround(
        F.try_divide(numerator.cast("decimal(19,0)") * 100, denominator), 2
    ).cast("double")


def within_percent(
    numerator: Column, denominator: Column, threshold_pct: float
) -> Column:
    """Check whether the unrounded ratio is at most ``threshold_pct`` percent."""
    return numerator * 100 <= denominator * F.lit(str(threshold_pct)).cast(
        "decimal(12,8)"
    )


def total(amount: Column | str, result_type: str = TOTAL_TYPE) -> Column:
    """Sum an amount column, returning 0 for empty or all-null input and null on overflow."""
    return F.coalesce(F.sum(amount), F.lit(0)).try_cast(result_type)
