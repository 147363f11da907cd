"""Score and tier expressions.

The two fixed scorers are simple formulas over the RFM features.  They stand
in for a fitted model wherever a report or a metric must be reproducible
without training (both are one division of exact integers, in doubles).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIERS = ("HIGH", "MEDIUM", "LOW")


def recency_score(recency: str = "recency_days", frequency: str = "frequency") -> Column:
    """p = recency / (recency + 60 * frequency)."""
    r = F.col(recency).cast("double")
    return r / (r + F.lit(60.0) * F.col(frequency).cast("double"))


def frequency_score(frequency: str = "frequency") -> Column:
    """p = 1 / (1 + frequency)."""
    return F.lit(1.0) / (F.lit(1.0) + F.col(frequency).cast("double"))


def risk_tier(p: Column | str, medium: float = 0.4, high: float = 0.7,
              closed: str = "left") -> Column:
    """LOW, MEDIUM or HIGH.

    ``closed="left"``: a bound belongs to the tier above it (0.4 is MEDIUM,
    0.7 HIGH).  ``closed="right"``: it belongs to the tier below (0.4 is LOW,
    0.7 MEDIUM).  NULL or NaN scores get a NULL tier.
    """
    p = F.col(p) if isinstance(p, str) else p
    if closed == "left":
        is_high, is_medium = p >= high, p >= medium
    elif closed == "right":
        is_high, is_medium = p > high, p > medium
    else:
        raise ValueError("closed must be 'left' or 'right'")
    return (F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
            .when(is_high, "HIGH").when(is_medium, "MEDIUM").otherwise("LOW"))


def risk_bin(p: Column | str, bins: int = 20) -> Column:
    """Bin of width 1/bins: floor(p * bins), with p = 1 in the last bin."""
    p = F.col(p) if isinstance(p, str) else p
    return F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
