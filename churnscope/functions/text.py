"""Text normalisation and strict parsing of exported text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (spaces, tabs, line breaks).
_EDGE_SPACE = r"^\s+|\s+$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def norm_text(col: Column | str) -> Column:
    """Comparison form of free text: trimmed and lower case.

    No Unicode normalisation is applied, so a decomposed accent stays a
    different value from its composed form.
    """
    return F.lower(strip_space(col))


def iso_date(col: Column | str) -> Column:
    """Parse text that is exactly a valid ``yyyy-MM-dd`` calendar date.

    Other layouts, time parts and impossible days (``2023-02-30``) give NULL;
    nothing is guessed.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(
        c.rlike(_ISO_DAY) & (F.date_format(parsed, "yyyy-MM-dd") == c), parsed)
