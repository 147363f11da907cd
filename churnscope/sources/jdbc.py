"""Relational databases over JDBC: batched writes and key-range parallel reads.

The database must be reachable from every executor (a server, not a file
embedded in one process).  Credentials come from the caller, never from the
code, and values travel as bound parameters through the JDBC driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_rows: int = 200) -> None:
    """Insert ``df`` into ``table`` in batches of ``batch_rows`` rows; every
    partition writes through its own connection."""
    writer = df.write.mode(mode).option("batchsize", batch_rows)
    writer.jdbc(url, table, properties=dict(properties or {}))


def key_range_options(lower: int, upper: int, slices: int) -> dict[str, str]:
    """Options that split a read into ``slices`` ranges of the key."""
    return {"lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(max(1, slices))}


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, slices: int,
              properties: dict[str, str] | None = None,
              bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries over the numeric
    ``key``.  Without ``bounds`` the key's min and max are asked first (one
    small query) so the ranges cover every row."""
    props = dict(properties or {})
    if bounds is None:
        edges = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                                 properties=props).select(F.col("lo").cast("long"),
                                                          F.col("hi").cast("long")).collect()[0])
        bounds = (edges[0] or 0, edges[1] or 0)
    opts = key_range_options(bounds[0], bounds[1], slices)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(opts["lowerBound"]),
                           upperBound=int(opts["upperBound"]),
                           numPartitions=int(opts["numPartitions"]), properties=props)
