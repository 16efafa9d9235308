"""Best-two-fit packing of documents into token sequences of fixed size.

A document is its token ids and one closing id. Only documents longer than a
sequence are cut; their first piece takes the remainder, so all others are full.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces of each length, which has at most one row per length whatever
the size of the corpus. A bin takes the longest piece left and is filled
greedily with the longest that fit. Then its shortest piece gives way to two
pieces still unpacked, if they fill the gap better. A finished bin is repeated
as often as its lengths last. Spark counts the lengths, numbers the pieces of
each length and hands every piece the place with its number.

Null and empty texts are one closing id each. Repeated rows are packed once per
row. Other columns of the pieces pass through. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.config import read_table
from squall.llm.storage import saved

SEQUENCE_TOKENS = 2048
CLOSING_ID = 0
GROUP_BITS = 13  # pieces placed at once: 2 ** 13, up to 64 MB if they carry full sequences
# How byte-level models split a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length`` and ``ids`` (little-endian 32-bit ids) of each document's pieces.

    ``ranks_path`` is a byte-level vocabulary: base64 bytes and rank per line.
    """
    ranks = bytes(docs.sparkSession.read.format("binaryFile").load(ranks_path).select("content").first()[0])
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        model = tiktoken.Encoding("documents", pat_str=WORDS, mergeable_ranks=table, special_tokens=END_OF_TEXT)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                rows, pieces, starts, lengths, held = [], [], [], [], []
                for row, text in enumerate(some.column(1).to_pylist()):
                    ids = np.append(model.encode_to_numpy(text or "", allowed_special="all"), CLOSING_ID).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        held.append(ids[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(held, pa.binary())],
                    schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


@dataclass
class Plan:
    """Places for numbered pieces: one row per bin pattern and length in it.

    Row i serves the pieces of ``length`` numbered from ``first`` on. Each of
    the pattern's bins, numbered from ``bin``, takes ``copies`` of them side by
    side from ``offset`` on. Rows are sorted by length and first number.
    """

    length: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    bin: np.ndarray
    offset: np.ndarray
    bins: int

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin and offset of the pieces with these lengths and numbers."""
        span = np.int64(1) << 48  # more pieces than any length has
        row = np.searchsorted(self.length * span + self.first, length * span + number, "right") - 1
        at = number - self.first[row]
        return self.bin[row] + at // self.copies[row], self.offset[row] + at % self.copies[row] * length


def _fill(left: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths and copies for one bin, from the numbers ``left`` of each length."""
    chosen: dict[int, int] = {}
    gap, usable = capacity, np.flatnonzero(left)
    while len(usable := usable[: np.searchsorted(usable, gap, "right")]):
        longest = int(usable[-1])
        chosen[longest] = min(int(left[longest]), gap // longest)
        gap -= longest * chosen[longest]
        usable = usable[:-1]
    shortest = min(chosen)
    if gap == 0 or sum(chosen.values()) == 1:
        return chosen
    # two unpacked pieces for the shortest one: for each first, the longest second that still fits
    rest = left.copy()
    for length, copies in chosen.items():
        rest[length] -= copies
    room = gap + shortest
    fits = np.maximum.accumulate(np.where(rest[: room + 1] > 0, np.arange(room + 1), 0))
    one = np.flatnonzero(rest[:room] > 0)
    if not len(one):
        return chosen
    two = fits[room - one]
    two = np.where((two == one) & (rest[one] < 2), fits[one - 1], two)
    both = np.where(two > 0, one + two, 0)
    best = int(np.argmax(both))
    if both[best] > shortest:
        chosen[shortest] -= 1
        for length in (int(one[best]), int(two[best])):
            chosen[length] = chosen.get(length, 0) + 1
    return {length: copies for length, copies in chosen.items() if copies}


def plan_bins(counts: np.ndarray, capacity: int) -> Plan:
    """Pack ``counts[n]`` pieces of each length n (1 to ``capacity``) into bins."""
    left = counts.astype(np.int64).copy()
    used = np.zeros_like(left)
    rows, bins = [], 0
    while left.any():
        pattern = _fill(left, capacity)
        times = min(int(left[length]) // copies for length, copies in pattern.items())
        offset = 0
        for length, copies in pattern.items():
            rows.append((length, used[length], copies, bins, offset))
            used[length] += copies * times
            left[length] -= copies * times
            offset += length * copies
        bins += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return Plan(*table, bins)


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their ``length`` is 1 to ``capacity``."""
    pieces = saved(pieces, "pieces").withColumn("_group", F.shiftright(F.monotonically_increasing_id(), GROUP_BITS))
    sizes = saved(pieces.groupBy("_group", "length").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    plan = plan_bins(counts, capacity)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_group")) - F.col("n")
    numbered = sizes.select("_group", F.col("length").alias("of"), before.alias("number"))
    names = [c for c in pieces.columns if c != "_group"]
    schema = T.StructType([*pieces.select(names).schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(rows: pa.Table, starts: pa.Table) -> pa.Table:
        length = rows.column("length").to_numpy()
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        number = np.empty(len(length), np.int64)
        number[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered)
        first = np.zeros(capacity + 1, np.int64)
        first[starts.column("of").to_numpy()] = starts.column("number").to_numpy()
        sequence, offset = plan.places(length, number + first[length])
        return rows.select(names).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return pieces.groupBy("_group").cogroup(numbered.groupBy("_group")).applyInArrow(place, schema)


def packed_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids in place of the ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = token_pieces(docs, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
