"""Short human labels for counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postreel.functions.text import _col


def _one_decimal(x: Column) -> Column:
    # DecimalFormat rounds the exact binary value half-to-even, as printf does.
    return F.call_function("format_number", x, F.lit("0.0"))


def count_label(c: Column | str) -> Column:
    """`1.2M` from a million up, `3.4k` from a thousand up, else the integer."""
    n = _col(c).cast("bigint")
    return (
        F.when(n >= 1_000_000,
               F.concat(_one_decimal(n.cast("double") / F.lit(1_000_000.0)), F.lit("M")))
        .when(n >= 1_000,
              F.concat(_one_decimal(n.cast("double") / F.lit(1_000.0)), F.lit("k")))
        .otherwise(n.cast("string"))
    )
