"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the phrases into longer phrases, and so on.
Deterministic coin tossing chooses the cuts: each symbol is labelled by where
it first differs from its left neighbour, a few times over, and a phrase
starts at each label that is larger than those beside it. A cut depends on a
handful of symbols around it alone, so equal passages get equal phrase names
inside, wherever they stand. The fingerprint keeps the smallest phrase name of
each of 64 slots; the share of equal slots estimates how much two texts share.

Equal texts have equal fingerprints. Null and empty texts have the same one,
all slots empty, and are fully alike. Whole texts are parsed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.llm.words import chunks, content_hashes, mix

SLOTS = 64
WIDTH = 4  # hex digits of a slot
EMPTY = "-" * WIDTH
FIRST_LEVEL = 2  # phrases of fewer levels are shorter than a word and stand in every text
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _toss(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Label of each symbol: the lowest bit in which it differs from its left neighbour, and that bit; 0 if equal."""
    apart = symbols ^ left
    bit = np.bitwise_count((apart & (~apart + apart.dtype.type(1))) - apart.dtype.type(1))
    labels = 1 + 2 * bit + ((symbols >> bit.astype(symbols.dtype)).astype(np.uint8) & np.uint8(1))
    return np.where(apart == 0, np.uint8(0), labels)


_every = np.arange(256, dtype=np.uint8)
_TOSSED = _toss(np.repeat(_every, 256), np.tile(_every, 256))  # by symbol * 256 + left neighbour


def _left(values: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Left neighbours; before the first symbol of a row stands one that differs in the lowest bit."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[heads] = values[heads] ^ values.dtype.type(1)
    return out


def phrases(symbols: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the next level's phrases. ``heads``: index of each row's first symbol; rows are not empty.

    Equal neighbours, as in a run of one letter, never start a phrase, so a run
    of any length stays in one.
    """
    labels = symbols if symbols.dtype == np.uint8 else _toss(symbols, _left(symbols, heads))
    for _ in range(3):  # labels shrink to under 18, 12 and 10
        labels = _TOSSED[(labels.astype(np.uint16) << 8) | _left(labels, heads)]
    rises = np.empty(len(labels) + 1, bool)
    rises[1:-1] = labels[1:] > labels[:-1]
    rises[heads] = False
    rises[-1] = False
    cut = rises[:-1] & ~rises[1:]
    cut[heads] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(symbols))
    return content_hashes(_BYTES[symbols] if symbols.dtype == np.uint8 else symbols, starts, ends), np.searchsorted(starts, heads)


def slot_minima(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row, the smallest phrase name of each slot; all ones where a slot is empty."""
    minima = np.full((len(offsets) - 1) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    rows = np.flatnonzero(np.diff(offsets))
    symbols, heads, level = data, offsets[:-1][rows], 0
    while len(rows):
        symbols, heads = phrases(symbols, heads)
        sizes = np.diff(np.append(heads, len(symbols)))
        level += 1
        if level >= FIRST_LEVEL:
            slot = np.repeat(rows, sizes) * SLOTS + (symbols & np.uint64(SLOTS - 1)).astype(np.int64)
            np.minimum.at(minima, slot, symbols)
            going = sizes > 1
            symbols, rows, sizes = symbols[np.repeat(going, sizes)], rows[going], sizes[going]
            heads = np.cumsum(sizes) - sizes
    return minima.reshape(-1, SLOTS)


def fingerprint_texts(texts: pa.Array) -> list[str]:
    out = []
    for _, _, data, offsets in chunks(texts, 1 << 20):
        minima = slot_minima(data, offsets)
        short = (mix(minima) >> np.uint64(64 - 4 * WIDTH)).astype(">u2").tobytes().hex()
        empty = minima == np.iinfo(np.uint64).max
        for row, gaps in enumerate(empty):
            text = short[row * SLOTS * WIDTH : (row + 1) * SLOTS * WIDTH]
            if gaps.any():
                text = "".join(EMPTY if gap else text[i * WIDTH : (i + 1) * WIDTH] for i, gap in enumerate(gaps))
            out.append(text)
    return out


def fingerprint(df: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` and a fingerprint column for each text column, as ``{text: fingerprint}``."""
    schema = T.StructType([*(df.schema[c] for c in keep), *(T.StructField(name, T.StringType()) for name in texts.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(fingerprint_texts(batch.column(len(keep) + i)), pa.string()) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *found], schema.names)

    return df.select(*keep, *texts).mapInArrow(run, schema)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal slots among those that either fingerprint fills, from 0 to 1; 1 for two empty texts."""
    places = F.sequence(F.lit(1), F.lit(SLOTS * WIDTH), F.lit(WIDTH))

    def slots(test) -> Column:
        return F.size(F.filter(places, lambda p: test(F.substr(one, p, F.lit(WIDTH)), F.substr(other, p, F.lit(WIDTH)))))

    filled = slots(lambda a, b: (a != EMPTY) | (b != EMPTY))
    return F.when(filled == 0, 1.0).otherwise(slots(lambda a, b: (a == b) & (a != EMPTY)) / filled)
