"""Word hashes in vector form against plain splitting."""

from __future__ import annotations

import re

from churnscope.llm.words import line_word_hashes


def check(text):
    words, lines = [], []
    for k, line in enumerate(text.split("\n")):
        for word in re.findall(r"[^\x20\x09-\x0D]+", line.lower()):
            words.append(word)
            lines.append(k)
    hashes, found = line_word_hashes(text)
    assert found.tolist() == lines
    codes = dict(zip(words, hashes.tolist()))
    assert [codes[w] for w in words] == hashes.tolist()  # equal words, equal hashes
    assert len(set(codes.values())) == len(codes)  # different words, different hashes


def test_line_word_hashes():
    for text in ("", " \n\t\n", "a", "\n a b\r\nB A b Été éTÉ\n\nab ba aab aba \x00 \x00\x00",
                 "x" * 70_000 + " " + "x" * 70_001):
        check(text)


def test_text_of_several_parts():
    check("\n".join(f"word{k} {k} ä{k % 7}" for k in range(120_000)))
