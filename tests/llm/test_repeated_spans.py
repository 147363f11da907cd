"""Suffix arrays and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from churnscope.llm import repeated_spans as spans
from churnscope.llm.suffix_array import common_prefixes, prefix_order, suffix_array

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("letters,size", [(1, 50), (2, 400), (3, 2000), (200, 3000)])
def test_suffix_array_and_prefixes(letters, size):
    text = np.random.default_rng(letters).integers(1, letters + 1, size)
    text = np.r_[text, text[: size // 2], 0].astype(np.uint16)
    order = suffix_array(text)
    plain = text.tolist()
    assert order.tolist() == sorted(range(len(plain)), key=lambda k: plain[k:])
    prefixes = common_prefixes(text, order)
    for a, b in zip(order[:-1], order[1:]):
        n = next(n for n in range(len(plain)) if plain[a + n] != plain[b + n])
        assert prefixes[b] == n


@pytest.mark.parametrize("size", [1, 5, 37, 400])
def test_order_by_first_characters(size):
    text = np.random.default_rng(size).integers(97, 99, 900).astype(np.uint8)
    text = np.r_[text, text]
    order, rank = prefix_order(text, size)
    plain = bytes(text) + bytes(size)
    assert order.tolist() == sorted(range(len(text)), key=lambda k: plain[k:k + size])
    names = {plain[k:k + size]: rank[k] for k in range(len(text))}
    assert all(names[plain[k:k + size]] == rank[k] for k in range(len(text))) and len(set(names.values())) == len(names)


def brute_force(rows, size):
    texts = [(i, (t or "").encode()) for i, t in rows]
    places = {}
    for n, (_, t) in enumerate(texts):
        for k in range(len(t) - size + 1):
            places.setdefault(t[k:k + size], []).append((n, k))
    gone = [np.zeros(len(t), bool) for _, t in texts]
    for found in places.values():
        if len(found) > 1:
            for n, k in found:
                gone[n][k:k + size] = True
    return sorted((i, len(t), int(g.sum()), int((np.diff(np.r_[0, g]) == 1).sum()), hashlib.sha256(
        bytes(np.frombuffer(t, np.uint8)[~g])).hexdigest()) for (i, t), g in zip(texts, gone))


def made_up_rows():
    """Texts made up for the test: shared passages, edits, runs of one letter and repeats within."""
    rng = random.Random(2)
    fresh = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [fresh(n) for n in (300, 399, 400, 401, 700, 2000)]
    rows = []
    for i in range(40):
        text = fresh(rng.randrange(300)).join(rng.choice(passages) for _ in range(rng.randrange(4)))
        if text and i % 3 == 0:
            k = rng.randrange(len(text))
            text = text[:k] + "X" + text[k + 1:]
        rows.append((i, text))
    return rows + [(50, "z" * 900), (51, "ab" * 450), (52, None), (53, ""), (54, fresh(1500)), (55, "z" * 500)]


@pytest.mark.parametrize("alike", [2000, 2])
def test_equals_brute_force(spark, monkeypatch, alike):
    monkeypatch.setattr(spans, "_ALIKE", alike)  # few: anchors with many surroundings are split
    rows = made_up_rows()
    result = spans.remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, result)) == brute_force(rows, 400)


def test_passage_of_many_documents_does_not_meet_in_one_task(spark, monkeypatch):
    compared = spans._compared

    def bounded(size):
        inner = compared(size)

        def run(batches):
            batches = list(batches)
            if batches:
                assert pd.concat(batches).groupby("anchor").size().max() <= 5
            yield from inner(iter(batches))
        return run

    monkeypatch.setattr(spans, "_ALIKE", 5)
    monkeypatch.setattr(spans, "_compared", bounded)
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = fresh(450)
    rows = [(i, fresh(300) + passage + fresh(300)) for i in range(40)]
    result = spans.remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, result)) == brute_force(rows, 400)


def test_copies_of_a_whole_text_are_not_compared(spark, monkeypatch):
    def none_left(size):
        def run(batches):
            assert not any(map(len, batches))
            yield from ()
        return run

    monkeypatch.setattr(spans, "_compared", none_left)
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefgh ") for _ in range(1200))
    rows = [(1, text), (2, text), (3, text[::-1])]
    result = spans.remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, result)) == brute_force(rows, 400)


def test_empty_table_and_repeated_rows(spark):
    assert spans.remove_repeated_spans(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "".join(chr(97 + k * k % 23) for k in range(500))
    rows = spans.remove_repeated_spans(spark.createDataFrame([(1, text), (1, text), (None, text)], SCHEMA))
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows.collect()) == [(0, 0), (1, 500), (1, 500)]
