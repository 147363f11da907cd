"""Conforming, the data job, exports, CSV ingest, bound parameters and the
order change feed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from churnscope.sources.csv import read_csv, write_csv


def test_csv_keeps_odd_text(spark, tmp_path):
    # Made-up text that CSV files easily lose or confuse.
    odd = ["\\N", "\\\\N", "\\", "a\\", 'say "x"', '"', "a,b", "N", "\\n", "x\\N", "", None, " ", "é\u2028"]
    for name, more in (("plain", []), ("breaks", ["two\nlines", "\r\n"])):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(odd + more)], "k long, t string")
        write_csv(df.coalesce(1), str(tmp_path / name))
        assert sorted(read_csv(spark, str(tmp_path / name), df.schema).collect()) == df.collect()


def test_a_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    df = spark.range(20_000).withColumn("t", F.concat(F.lit("text "), F.col("id")))
    write_csv(df.coalesce(1), str(tmp_path / "large"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        back = read_csv(spark, str(tmp_path / "large"), df.schema)
        assert back.rdd.getNumPartitions() > 3
        assert back.agg(F.count("*"), F.sum("id")).first() == df.agg(F.count("*"), F.sum("id")).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
