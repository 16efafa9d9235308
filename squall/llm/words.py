"""Vectorised splitting and hashing of words over Arrow text, in bounded chunks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20  # a single longer text is still one chunk

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true for bytes inside any of the inclusive ranges."""
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low : high + 1] = True
    return out


NOT_SPACE = ~byte_class((9, 13), (32, 32))
ALNUM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))  # digits, letters and all non-ASCII


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows as (first row, end row, UTF-8 bytes, row offsets); null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    n = len(texts)
    if not n:
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, width)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(ends, ends[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, stop, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


@dataclass
class Words:
    """Words of a chunk: byte spans, and the index of each row's first word (one more entry than rows)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Maximal runs of ``in_word`` bytes; a run never crosses a row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word.take(data)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    met = np.unique(offsets)  # where a run goes on in the next row, it ends and begins anew
    met = np.repeat(met[inside[met] & inside[met + 1]], 2)
    if len(met):
        edges = np.insert(edges, np.searchsorted(edges, met), met)
    starts, ends = edges[::2].copy(), edges[1::2].copy()
    return Words(starts, ends, np.searchsorted(starts, offsets))


def content_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``codes``; equal spans hash alike wherever they stand."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power("up", len(codes) + 1)[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Content hash of each byte span, by default with A-Z as lower case."""
    return content_hashes((_CODES[LOWER] if fold_case else _CODES).take(data), starts, ends)
