"""The corpus pipeline's stages on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, copies string"


def text(seed, count=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(count))


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, s, "en", len(t or ""), "x") for i, t, s in texts], SCHEMA)


def test_mix_counts_documents_without_id(spark):
    texts = [(None, text(k), "a") for k in range(40)] + [(7, text(100 + k), "a") for k in range(40)]
    docs = rows_of(spark, [*texts, (8, None, "a"), (9, "", None)])
    found = corpus_pipeline.mix(spark, docs, "").collect()
    # one source takes 1.5 times its words: every document once or twice
    assert len(found) == 80
    assert {r.copies for r in found} == {1, 2}
    assert sum(r.copies for r in found) == pytest.approx(120, abs=1)
    assert sum(r.copies for r in found if r.doc_id is None) < 80


def test_mix_gives_equal_rows_one_row(spark):
    docs = rows_of(spark, [(1, text(1), "a")] * 4)
    found = corpus_pipeline.mix(spark, docs, "").collect()
    assert [(r.doc_id, r.copies) for r in found] == [(1, 6)]


def test_mix_of_nothing(spark):
    assert corpus_pipeline.mix(spark, rows_of(spark, []), "").count() == 0


def test_near_copies_leave_one(spark):
    docs = rows_of(spark, [(3, text(1), "a"), (5, text(1) + " end", "b"), (6, text(2), "a"), (None, text(1), "a")])
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in found.collect()) == [0, 3, 6]


def test_repeated_lines_go_and_documents_stay(spark):
    docs = rows_of(spark, [(1, text(1) + "\n" + text(2), "a"), (2, text(3) + "\n" + text(2), "a"), (3, None, "b")])
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == {1: text(1) + "\n" + text(2), 2: text(3), 3: None}


def test_leaks_go(spark, tmp_path):
    item = "What colour does the made up river have in spring?\nIt turns a deep shade of green"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = rows_of(spark, [(1, text(1) + " " + item + " " + text(2), "a"), (2, text(3), "a"), (None, text(4), "a")])
    found = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in found.collect()) == [0, 2]
