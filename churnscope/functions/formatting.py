"""Display formats for report columns (text built by Spark, not Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(col: Column | str, places: int = 1) -> Column:
    """0.1234 -> '12.3%'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.format_number(c * 100, places), F.lit("%"))


def currency(col: Column | str, symbol: str = "$", places: int = 2) -> Column:
    """1234.5 -> '$1,234.50' (negative amounts as '-$12.00')."""
    c = F.col(col) if isinstance(col, str) else col
    body = F.concat(F.lit(symbol), F.format_number(F.abs(c), places))
    return F.when(c < 0, F.concat(F.lit("-"), body)).otherwise(body)


def signed_percent(col: Column | str, places: int = 1) -> Column:
    """A percentage difference with its sign: 12.34 -> '+12.3%', -5 -> '-5.0%'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")),
                    F.format_string(f"%.{places}f", c), F.lit("%"))
