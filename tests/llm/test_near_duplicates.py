"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.near_duplicates import near_duplicates, sketch

SCHEMA = "doc_id long, text string"


def shingles(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    changed = True
    near = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in near:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return {i: (len(sets[i]), component[i]) for i in sets}


def made_up_rows():
    """Texts made up for the test: a family of edited copies, exact copies and odd ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows, base = [], [rng.choice(words) for _ in range(120)]
    for i in range(80):
        text = list(base)
        for _ in range(rng.randrange(6)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((500 - i, " ".join(text)))
    rows += [(1000 + i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))))
             for i in range(60)]
    rows += [(2000, "One two"), (2001, "one\ttwo "), (2002, "one two three"), (2003, ""),
             (2004, None), (2005, " \n"), (2006, "É x a b c d"), (2007, "é x a b c d"),
             (2008, "long " * 30_000)]
    return rows


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("component", F.lit("x"))
    expected = brute_force(rows)
    assert found(near_duplicates(docs)) == expected
    assert found(near_duplicates(docs, part=7)) == expected  # groups cut into parts


def test_empty_repeated_and_null_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")]
    result = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in result) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_sketches_fill_and_estimate():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**63, 900).astype(np.uint64)
    for size in (1, 3, 40, 900):
        assert (sketch(a[:size], 128) != np.uint64(2**64 - 1)).all()
    share = np.mean([(sketch(a[i:i + 80], 128) == sketch(a[i + 20:i + 100], 128)).mean()
                     for i in range(0, 800, 20)])
    assert abs(share - 0.6) < 0.05


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 400)] + [(7, 7), (None, 3), (9, 9)]
    edges = spark.createDataFrame(path + star, "src long, dst long")
    result = {r.node: r.component for r in connected_components(edges).collect()}
    assert result == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(300, 400)}}
