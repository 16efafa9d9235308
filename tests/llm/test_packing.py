"""Packed sequences: the tokenizer library's ids, no gaps, and few sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.llm.packing import pack_sequences, plan_bins, token_pieces


def test_sequences_hold_every_document_without_gaps(spark):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", " ", "don't  stop\n\n\n now", "Ünï ٣٤ 漢字 🎉  x", "end<|endoftext|> of", "x" * 9000, " " * 5000, "y\n" * 4000]
    texts += [" ".join(rng.choice(("word", "Other", "42,", "naïve")) for _ in range(rng.randrange(90))) for _ in range(300)]
    rows = [(i // 2 if i > 290 else i, t) for i, t in enumerate(texts)] + [(3, texts[3])] * 2 + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("length", "piece", "of", "number")})
    packed = pack_sequences(token_pieces(docs.repartition(4), os.path.join(folder, "byte_bpe_50k.tiktoken"), 64), 64).collect()

    expected = defaultdict(int)
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 64 + 1
        for piece, start in enumerate([0, *range(first, len(ids), 64)]):
            expected[doc_id, piece, start, tuple(ids[start : start + 64] if piece else ids[:first])] += 1
    found, bins = defaultdict(int), defaultdict(list)
    for r in packed:
        ids = tuple(np.frombuffer(r["ids"], "<u4").tolist())
        assert len(ids) == r["length"]
        found[r["doc_id"], r["piece"], r["start"], ids] += 1
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    assert found == expected
    for places in bins.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(bins) <= -(-sum(r["length"] for r in packed) // 64) + 2


def test_no_documents_fill_no_sequence(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_sequences(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plans_place_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(3, 60))
    counts = np.concatenate(([0], rng.integers(0, rng.choice((3, 2000)), size) * rng.integers(0, 2, size)))
    plan = plan_bins(counts, size)
    length = np.repeat(np.arange(size + 1), counts)
    number = np.concatenate([np.arange(n) for n in counts]) if len(length) else length
    if not len(length):
        assert plan.bins == 0
        return
    bins, offset = plan.places(length, number)
    cells = np.concatenate([b * size + np.arange(o, o + n) for b, o, n in zip(bins.tolist(), offset.tolist(), length.tolist(), strict=True)])
    assert len(np.unique(cells)) == len(cells) and set(bins.tolist()) == set(range(plan.bins))
    assert (offset + length <= size).all()


def test_two_shorter_pieces_fill_the_gap_better():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2
    assert plan_bins(counts, 10).bins == 2  # 6 + 3 leaves a gap of one; 6 + 2 + 2 fills the bin
    assert len(np.unique(plan_bins(counts, 10).places(np.array([6, 2, 2]), np.array([0, 0, 1]))[0])) == 1
