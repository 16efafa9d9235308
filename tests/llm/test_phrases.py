"""Phrase mining against plain counting, also with fingerprints so short that they collide."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from squall.llm.phrases import collocations, frequent_phrases

BEST = 40


def plain_collocations(rows, least=10):
    found, words = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = lang if lang is not None else "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            found[lang].update(tuple(piece[i : i + n]) for n in (1, 2, 3) for i in range(len(piece) - n + 1))
    out = set()
    for lang, n in found.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        covered = {p for p, a in often.items() if len(p) == 2 and any(2 * b >= a and p in (q[:2], q[1:]) for q, b in often.items() if len(q) == 3)}
        ranked = []
        for p in often.keys() - covered:
            score, k = min((1_000_000 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:BEST], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = ["new", "York", "City", "été", "ÉTÉ", "is", "in", "the", "x\x85y", " ", "a-b", "'"]

    def text():
        return "".join(rng.choice(vocabulary) + rng.choice((" ", " ", "  ", "\t", ". ", ",", "\n", "\x0b")) for _ in range(rng.randrange(60)))

    made = [(i % 90, rng.choice(("en", "de", None, "und", "")), text()) for i in range(700)]
    copies = [(500 + i, "en", "the same  Words again\nand again") for i in range(40)]  # a large group of equal texts
    return [*made, *copies, (None, "en", "new york city " * 3000), (7, "en", None), (8, None, ""), (9, "fr", " .\n "), made[0], made[0]]


@pytest.mark.parametrize("bits", [64, 9])
def test_collocations_equal_plain_counting(spark, rows, bits):
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string").withColumns({c: F.lit(None).cast("string") for c in ("print", "wanted", "n", "words")})
    found = collocations(*frequent_phrases(docs.repartition(3), bits=bits), best=BEST)
    expected = plain_collocations(rows)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 60


def test_no_documents_have_no_phrases(spark):
    phrases, words = frequent_phrases(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert phrases.count() == words.count() == collocations(phrases, words).count() == 0
