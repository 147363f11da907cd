"""Repeated lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from churnscope.llm.line_dedup import drop_lines, repeated_lines

SCHEMA = "doc_id long, text string, n_chars long"


def brute_force(rows, percent=80):
    lines = {(i, k): frozenset(line.lower().split()) for i, t, _ in rows if t is not None
             for k, line in enumerate(t.split("\n"))}
    lines = {at: s for at, s in lines.items() if s}
    return {a for a in lines if any(b < a and 100 * len(lines[a] & lines[b])
                                    >= percent * len(lines[a] | lines[b]) for b in lines)}


def made_up_rows():
    """Documents made up for the test, with copied and edited lines."""
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    pool = [[rng.choice(words) for _ in range(rng.randrange(1, 40))] for _ in range(12)]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(rng.randrange(5)):
            line = list(rng.choice(pool)) if rng.random() < 0.6 else [
                rng.choice(words) for _ in range(rng.randrange(1, 30))]
            for _ in range(rng.randrange(5)):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(" ".join(line))
        text = "\n".join(lines)
        rows.append((i * 7 % 120, text, len(text)))
    return rows + [(900, None, None), (901, "", 0), (902, "A b c d e", 9), (903, "e D c b\ta", 9)]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("line_no", F.lit(1))
    found = repeated_lines(docs).collect()
    assert {(r.doc_id, r.line_no) for r in found} == brute_force(rows)
    assert len({(r.doc_id, r.line_no) for r in found}) == len(found)
    assert all((r.match_doc_id, r.match_line_no) < (r.doc_id, r.line_no) for r in found)


def test_short_lines_match(spark):
    rows = [(1, "All rights reserved.\n\nla la la la la la\nmenu", 0), (2, "x\nall rights Reserved.\n\nLa la", 0),
            (3, "今日は良い天気です。\nall rights\none two three four", 0),
            (4, "今日は良い天気です。\none two three four five\nmenu\n ", 0)]
    found = repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.line_no, r.match_doc_id, r.match_line_no, r.similarity) for r in found) == [
        (2, 1, 1, 0, 1.0), (2, 3, 1, 2, 1.0), (4, 0, 3, 0, 1.0), (4, 1, 3, 2, 0.8), (4, 2, 1, 3, 1.0)]


def test_empty_table_and_null_ids(spark):
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e", 9), (1, "a b c d e", 9)]
    assert repeated_lines(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_drop_lines(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", 5), (2, "x", 1), (3, None, None)], SCHEMA)
    lines = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, line_no int")
    assert sorted(map(tuple, drop_lines(docs, lines).collect())) == [
        (1, "a\nc", 3), (2, "", 0), (3, None, None)]
