"""Parallel running totals against a brute-force count, and committed table
versions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnscope.operators.ordering import running_totals
from churnscope.sources.tables import TableStore


def test_running_totals_match_brute_force(spark):
    # One group holds two thirds of the rows, so it must span several slices.
    rows = [(("hot" if i % 3 else f"g{i % 5}"), (i * 7919) % 1000 / 10.0, i, i % 2)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score double, id long, y int")
    out = running_totals(df, ["g"], [F.col("score").desc(), F.col("id")],
                         {"n": F.lit(1).cast("long"), "pos": F.col("y").cast("long")},
                         slices=7).collect()
    by_group = {}
    for g, s, i, y in rows:
        by_group.setdefault(g, []).append((-s, i, y))
    want = {}
    for g, items in by_group.items():
        pos = 0
        for k, (_, i, y) in enumerate(sorted(items), start=1):
            pos += y
            want[i] = (k, pos)
    assert len(out) == len(rows)
    assert all(want[r["id"]] == (r["n"], r["pos"]) for r in out)


def test_running_totals_without_groups(spark):
    df = spark.range(1, 501).withColumnRenamed("id", "k")
    out = running_totals(df, [], [F.col("k").desc()], {"rank": F.lit(1).cast("long")}, slices=4)
    assert {(r["k"], r["rank"]) for r in out.collect()} == {(k, 501 - k) for k in range(1, 501)}


def test_table_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("t")
    v1 = store.write(spark.range(3), "t", "00000000000000000001")
    v2 = store.write(spark.range(5), "t", "00000000000000000002")
    assert store.read("t").count() == 5 and store.read("t", v1).count() == 3
    # Writing a committed version again is skipped.
    assert store.write(spark.range(9), "t", v2) == v2 and store.read("t").count() == 5
    # A folder without a commit marker (a stopped write) is never read.
    os.makedirs(tmp_path / "t" / "v=00000000000000000003")
    assert store.committed_versions("t") == [v1, v2]
