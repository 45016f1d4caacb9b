"""Number parsing, guarded arithmetic and rounding.

Every expression here is total: malformed text, zero divisors and NULLs give
NULL instead of raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number, with optional sign and surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def number_from_text(text: Column, allow_infinity: bool = True) -> Column:
    """Read a text as a double.

    Decimal and exponent numbers (white space around ignored) give their value,
    ``NaN`` gives NaN and, when ``allow_infinity``, ``Infinity`` and
    ``-Infinity`` give the infinities.  Anything else, or NULL, gives NULL.
    The pattern check keeps out forms Java would accept, such as ``1d`` or hex.
    """
    stripped = _strip(text)
    result = F.when(text.rlike(DECIMAL_TEXT), stripped.try_cast("double")).when(
        stripped == "NaN", F.lit(float("nan"))
    )
    if allow_infinity:
        result = result.when(stripped == "Infinity", F.lit(float("inf"))).when(
            stripped == "-Infinity", F.lit(float("-inf"))
        )
    return result


def is_number_text(text: Column) -> Column:
    """True when a text is a decimal or exponent number or ``NaN`` (white space ignored)."""
    return text.rlike(DECIMAL_TEXT) | (_strip(text) == "NaN")


def liquidity_ratio(volume: Column, cap: Column) -> Column:
    """volume / cap, half away from zero to 4 places on the quotient's decimal text.

    NULL when either input is NULL or the cap is 0; NaN when an input is NaN.
    """
    return (
        F.when(volume.isNull() | cap.isNull() | (cap == 0), F.lit(None).cast("double"))
        .when(F.isnan(volume) | F.isnan(cap), F.lit(float("nan")))
        .otherwise(F.round(F.try_divide(volume, cap), 4))
    )


def pct_change(initial: Column, current: Column) -> Column:
    """(current - initial) / initial * 100, half away from zero to 2 places.

    NULL when either price is NULL or the initial price is 0.
    """
    return F.when(
        initial.isNull() | current.isNull() | (initial == 0), F.lit(None).cast("double")
    ).otherwise(F.round(F.try_divide(current - initial, initial) * 100, 2))


def is_value(x: Column) -> Column:
    """True for a number that is neither NULL nor NaN."""
    return x.isNotNull() & ~F.isnan(x)
