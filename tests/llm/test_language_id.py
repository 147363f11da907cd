"""Language predictions on made-up languages, held-out documents included."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from churnscope.llm import language_id

DOCS = "doc_id long, text string, lang string"
#: Syllables of three made-up languages.
SYLLABLES = {"aa": "ka to mi ru shi no".split(), "bb": "sch ung ber ein ch ö".split(), "cc": "eau é ion de la oi".split()}


def invented(rng, lang, count):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(count))


def test_held_out_documents(spark):
    rng = random.Random(2)
    rows = [(i, invented(rng, lang, rng.randrange(3, 200)), lang) for i, lang in enumerate(["aa", "bb", "cc", "aa"] * 100)]
    odd = [(900, None, "aa"), (901, "12 !? 3", "bb"), (902, invented(rng, "cc", 40), None), (903, "", None),
           (None, invented(rng, "aa", 40), "bb"), (904, "ka" * 700_000, None)]
    docs = spark.createDataFrame(rows + odd + rows[:2], DOCS).withColumn("score", F.lit("x"))
    found = language_id.identify_languages(docs, sample=60).collect()
    assert len(found) == len(rows) + len(odd) + 2
    by_id = {r.doc_id: r for r in found}
    unseen = [i for i, _, _ in rows if by_id[i].held_out]
    assert len(unseen) > 90 and np.mean([by_id[i].lang_pred == rows[i][2] for i in unseen]) > 0.97
    assert all((by_id[i].lang_pred, by_id[i].score, by_id[i].reliable) == ("und", 0, False) for i in (900, 901, 903))
    assert (by_id[902].lang_pred, by_id[None].lang_pred, by_id[904].lang_pred) == ("cc", "aa", "aa")
    assert all(0 <= r.score <= 1 for r in found)


def test_without_languages(spark):
    docs = spark.createDataFrame([(1, "ka to", None), (2, "mi", None)], DOCS)
    assert {r.lang_pred for r in language_id.identify_languages(docs).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0)).count() == 0


def test_scores_are_calibrated_and_doubtful_ones_rejected():
    rng = np.random.default_rng(3)
    truth = rng.integers(0, 2, 4000)
    sure = rng.random(4000)  # the chance that the first language is right
    truth = (rng.random(4000) > sure).astype(int)
    logits = 5 * np.stack([np.log(sure), np.log(1 - sure)], axis=1)  # five times too sure
    factor, least = language_id.calibrate(logits, truth, 0.95)
    assert 0.17 < factor < 0.24
    chance = np.maximum(sure, 1 - sure)
    relied_on = chance >= least
    assert 0.1 < relied_on.mean() < 0.5 and ((sure < 0.5) == truth)[relied_on].mean() > 0.93


def test_pieces_of_words():
    keys, counts = language_id.word_pieces([b"ab", b"c", b"abcde"])
    assert counts.tolist() == [3 + 2 + 1, 2 + 1, 6 + 5 + 4]
    alone = [language_id.word_pieces([w])[0].tolist() for w in (b"ab", b"c", b"abcde")]
    assert keys.tolist() == sum(alone, [])
