"""Product codes against plain integer clustering."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.llm.vector_codes import PARTS, ROUNDS, encode_vectors, hilbert_keys, integer_vectors, shortlist, train_codebooks


def plain_codes(vectors):
    """Code and error of each vector; the first 256 start the codebooks."""
    whole = np.floor(np.array(vectors, float) * 1024).astype(np.int64).reshape(len(vectors), PARTS, -1)
    codes, error = [], 0
    for part in whole.transpose(1, 0, 2):
        book = part[:256].copy()
        for again in range(ROUNDS + 1):
            apart = ((part[:, None] - book) ** 2).sum(axis=2)
            entry = apart.argmin(axis=1)
            if again < ROUNDS:
                for i in set(entry.tolist()):
                    book[i] = part[entry == i].sum(axis=0) // (entry == i).sum()
        codes.append(entry)
        error = error + apart.min(axis=1)
    return [(bytes(c.tolist()), int(e)) for c, e in zip(np.stack(codes, axis=1), error, strict=True)]


SCHEMA = "id long, label int, embedding array<float>"


def coded(rows):
    usable = integer_vectors(rows, "embedding").select("id", "label", "values")
    return encode_vectors(*train_codebooks(usable))


def test_codes_equal_plain_clustering(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(330, 8)), np.tile(rng.normal(size=8), (150, 1)), rng.integers(-1, 2, size=(120, 8))]).astype(np.float32)  # with equal vectors and ties
    rng.shuffle(vectors)
    good = [(i * 3, i % 5, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1, 0, None), (2, 0, [None] * 8), (4, 0, [float("nan")] * 8), (5, 0, [float("-inf")] * 8), (7, 0, []), (8, 0, [0.5] * 4)]
    extra = {c: F.lit(1) for c in ("values", "place", "row", "key")}
    rows = spark.createDataFrame(good + odd, SCHEMA).withColumns(extra).repartition(5)
    found = {r["id"]: (bytes(r["code"]), r["error"]) for r in coded(rows).collect()}
    assert found == dict(zip((g[0] for g in good), plain_codes(vectors), strict=True))


def test_repeated_rows_and_null_ids_are_coded_each(spark):
    rows = [(1, None, [0.5] * 4), (1, None, [0.5] * 4), (None, 3, [9.0] * 4), (None, 3, [9.0] * 4)]
    found = coded(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["id"] or 0, r["label"] or 0, r["error"]) for r in found) == [(0, 3, 0), (0, 3, 0), (1, 0, 0), (1, 0, 0)]


def test_no_vectors_and_refused_ones(spark):
    assert coded(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        integer_vectors(spark.createDataFrame([(1, 1, [1.0] * 6)], SCHEMA), "embedding")
    with pytest.raises(Exception, match="lies beyond"):
        coded(spark.createDataFrame([(1, 1, [1e9] * 8)], SCHEMA)).collect()


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_each_cell_after_a_neighbour(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_the_shortlist_holds_every_nearest_entry():
    rng = np.random.default_rng(2)
    for _ in range(200):
        points, entries = rng.integers(0, 6, (9, 3)), rng.integers(-4, 12, (20, 3))
        listed = shortlist(points.min(axis=0), points.max(axis=0), entries)
        apart = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert set(np.nonzero(apart == apart.min(axis=1, keepdims=True))[1]) <= set(listed)
