"""Headed UTF-8 CSV files in which NULL and empty text stay apart.

CSV has no NULL, so the files use the marker ``\\N`` for NULL (as database
bulk loaders do) and a quoted ``""`` for empty text.  Text that itself looks like the
marker is written with one more backslash.  Quotes within text are doubled.  Leading and trailing
spaces and tabs are written and read as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
_LIKE_MARKER = r"^\\+N$"


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def _guarded(text: Column) -> Column:
    return F.when(text.rlike(_LIKE_MARKER), F.concat(F.lit("\\"), text)).otherwise(text)


def _restored(text: Column) -> Column:
    return F.when(text.rlike(_LIKE_MARKER), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed UTF-8 CSV, dates as yyyy-MM-dd."""
    (_texts(df, _guarded).write.mode(mode).option("header", True).option("encoding", "UTF-8")
     .option("nullValue", NULL_MARKER).option("dateFormat", "yyyy-MM-dd").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def _breaks_within_values(spark: SparkSession, path: str) -> bool:
    """Whether a line ends inside quotes, that is, has an odd number of them."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).where(quotes % 2 == 1).take(1))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed UTF-8 CSV with a declared schema.

    FAILFAST: a row that does not fit the schema fails the job instead of
    becoming NULLs, and a missing path fails when the reader is created.
    Large files are read by many tasks, unless a value holds a line break: then a file can only be
    read from its start.
    """
    rows = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("encoding", "UTF-8").option("nullValue", NULL_MARKER).option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd").option("multiLine", _breaks_within_values(spark, path))
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    return _texts(rows, _restored)
