"""Display formatting for dashboard cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(x: Column, places: int) -> Column:
    """'$' and the amount with thousands separators and ``places`` decimals.

    ``format_number`` rounds the exact binary value half to even, so 2.675
    gives 2.67 and 0.125 gives 0.12.  NULL and NaN give NULL.
    """
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("$"), F.format_number(x, places))
    )
