"""Documents that hold a benchmark item, word for word or paraphrased.

Every document is read in overlapping windows. A randomised singular value
decomposition of TF-IDF passages, summed over the partitions that hold them,
gives a latent space in which each window is compared with every item by
cosine. Windows near an item are candidates; the longest common subsequence of
their words with the item's, and of the item's closing sentence (its answer),
then decides. Items of almost only common words do not stand out by cosine; their
candidates are all windows near which enough of their words stand.

Word weights, the latent space and the usual length of a window's vector all
come from every document and item, and all windows of all documents are
compared. Items are taken in blocks of ``ITEMS`` so that what each task holds has
a fixed size.

Null and empty texts and items match nothing. Repeated items and documents
each give their own rows. Columns other than id and text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.config import read_table
from squall.llm.words import ALNUM, chunks, span_hashes, split

ITEMS = 500
BANDS = 16  # of rows, in which the matrices of all tasks are added up
TASKS_PER_CORE = 4  # at most, where every task hands on a matrix
RANK = 128
STRIDE = 24  # words
WINDOW = 2 * STRIDE
COMMON = 0.1  # words in more than this share of the documents carry no weight
TELLING = 0.25  # items with a smaller share of words that carry weight are searched by word counts; ordinary ones have over a third
NEAR = 0.6  # share of an item's expected cosine with a window that holds it, from which a window is a candidate
VERBATIM, PARAPHRASE, ANSWER = 0.8, 0.6, 0.5  # shares of an item's, and its answer's, words in order


class Sequence:
    """A word sequence to be found, in order, in others."""

    def __init__(self, words: np.ndarray):
        self.length = len(words)
        self.known = np.unique(words)
        self.places: dict[int, int] = {}
        for i, w in enumerate(words.tolist()):
            self.places[w] = self.places.get(w, 0) | 1 << i

    def holds(self, words: np.ndarray) -> np.ndarray:
        """Which of ``words`` occur in this sequence."""
        return self.known[np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)] == words

    def share_in(self, other: np.ndarray, least: float = 0.0) -> float:
        """Longest common subsequence as a share of this sequence, by bit-parallel rows; 0 if surely under ``least``."""
        if not self.length:
            return 0.0
        other = other[self.holds(other)]
        if len(other) < least * self.length:
            return 0.0
        row = full = (1 << self.length) - 1
        for w in other.tolist():
            match = self.places[w] & row
            row = ((row + match) | (row - match)) & full
        return (self.length - row.bit_count()) / self.length


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    words = split(data, np.array([0, len(data)]), ALNUM)
    return span_hashes(data, words.starts, words.ends)


def answer_words(text: str) -> np.ndarray:
    """Words of the last sentence, which states a benchmark item's answer."""
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n", text.strip()) if s]
    return word_hashes(sentences[-1]) if sentences else np.zeros(0, np.uint64)


@dataclass
class Vocabulary:
    """Sorted word hashes of an item block, found among a text's words."""

    hashes: np.ndarray

    def __post_init__(self) -> None:
        self.near = np.zeros(1 << 20, bool)
        self.near[self.hashes >> np.uint64(44)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` that hold a known word, and its number."""
        at = np.flatnonzero(self.near[words >> np.uint64(44)])
        if not len(at) or not len(self.hashes):
            return at[:0], at[:0]
        number = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        hit = self.hashes[number] == words[at]
        return at[hit], number[hit]


def _chunk_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, _, data, offsets in chunks(texts, 1 << 20):
        words = split(data, offsets, ALNUM)
        yield row, span_hashes(data, words.starts, words.ends), words.first


def _summed(passages: DataFrame, part: Callable[[pa.Array], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum of the matrices that ``part`` gives for all batches of the one column of ``passages``.

    Every task adds up its own batches and hands on bands of rows, which Spark adds up band by band.
    Small partitions are read together, so that the matrices handed on do not outgrow the passages.
    """
    bands = np.array_split(np.arange(shape[0]), BANDS)
    passages = passages.coalesce(TASKS_PER_CORE * passages.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(bands)), pa.int32()), pa.array([total[b].tobytes() for b in bands], pa.binary())], ["band", "total"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(t) for t in rows.column("total").to_pylist())
        return pa.table({"band": rows.column("band")[:1], "total": pa.array([total.tobytes()], pa.binary())})

    total = np.zeros(shape)
    for row in passages.mapInArrow(run, "band int, total binary").groupBy("band").applyInArrow(add, "band int, total binary").collect():
        total[bands[row["band"]]] = np.frombuffer(row["total"]).reshape(-1, shape[1])
    return total


def document_counts(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How many texts hold each word; the last entry is the number of texts."""
    n = len(vocabulary.hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n + 1, np.int64)
        for batch in batches:
            for _, words, first in _chunk_words(batch.column(0)):
                at, number = vocabulary.find(words)
                row = np.searchsorted(first, at, "right") - 1
                held[:n] += np.bincount(np.unique(row * n + number) % max(n, 1), minlength=n)
            held[n] += len(batch)
        words = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(held[words])], ["word", "held"])

    out = np.zeros(n + 1)
    for word, held in texts.mapInArrow(run, "word long, held long").groupBy("word").agg(F.sum("held")).collect():
        out[word] = held
    return out


class Windows:
    """Windows over the texts of a chunk, as a sparse matrix of windows by known words.

    A window is two neighbouring blocks of ``STRIDE`` words, so each word is
    added once.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray, vocabulary: Vocabulary):
        blocks = -(-np.diff(first) // STRIDE)
        row_of = np.repeat(np.arange(len(blocks)), blocks)
        of_row = np.cumsum(blocks) - blocks
        starts = first[row_of] + STRIDE * (np.arange(len(row_of)) - of_row[row_of])
        at, self.number = vocabulary.find(words)
        self.block = np.searchsorted(starts, at, "right") - 1
        self.blocks = len(starts) + 1  # the last one is empty: it follows the only block of a short text
        last = np.append(row_of[1:] != row_of[:-1], True)[: len(row_of)]
        self.lead = np.flatnonzero(~last | (blocks[row_of] == 1))
        self.follow = np.where(last[self.lead], len(starts), self.lead + 1)
        self.starts = starts[self.lead]
        self.ends = np.minimum(self.starts + WINDOW, first[row_of[self.lead] + 1])

    def sums(self, vectors: np.ndarray) -> np.ndarray:
        """The sum of the vectors of every window's words."""
        held = np.bincount(self.block, minlength=self.blocks)
        begin = np.cumsum(held) - held
        out = np.zeros((self.blocks, vectors.shape[1]), np.float32)
        for i in range(held.max(initial=0)):  # the i-th known word of every block at once
            block = np.flatnonzero(held > i)
            out[block] += vectors.take(self.number[begin[block] + i], axis=0)
        return out.take(self.lead, axis=0) + out.take(self.follow, axis=0)

    def word_sums(self, sums: np.ndarray, n: int) -> np.ndarray:
        """For each of ``n`` words, the sum of ``sums`` over the windows that hold it, once for each place.

        One column at a time fits the processor's cache, where all columns do not.
        """
        around = np.zeros((self.blocks, sums.shape[1]), np.float32)
        around[self.lead] = sums
        around[self.follow] += sums
        out = np.empty((sums.shape[1], n))
        for i, of_block in enumerate(np.ascontiguousarray(around.T, float)):
            out[i] = np.bincount(self.number, of_block.take(self.block), n)
        return out.T


def latent_space(texts: DataFrame, items: pa.Array, vocabulary: Vocabulary, idf: np.ndarray, rank: int = RANK) -> tuple[np.ndarray, float]:
    """Weighted word vectors in the leading right singular vectors of the TF-IDF matrix of all windows.

    The windows of the few items together weigh as much as those of all texts,
    or what tells items apart would be lost among the texts' own subjects.

    Two distributed passes: one sketches the range of the matrix by random
    directions, the other gives the small matrix whose eigenvectors turn the
    sketch into singular vectors. Each direction is scaled to equal spread.
    Also returns the usual length of the vector of a text's window.
    """
    n = len(idf)
    if not n:
        return np.zeros((0, 1), np.float32), 1.0
    rank = min(rank, n)

    def weighed(part: Callable[[pa.Array], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
        """``part`` summed over all texts, and the same with the items; the last row of a part counts its windows."""
        all_texts, own = _summed(texts, part, (size + 1, rank)), part(items)
        return all_texts, all_texts[:-1] + own[:-1] * max(all_texts[-1, 0], 1) / max(own[-1, 0], 1)

    def sketch(column: pa.Array) -> np.ndarray:
        out = np.zeros((n + 1, rank))
        start = (idf[:, None] * np.random.default_rng(11).standard_normal((n, rank))).astype(np.float32)
        for _, words, first in _chunk_words(column):
            windows = Windows(words, first, vocabulary)
            out[:n] += windows.word_sums(windows.sums(start), n)
            out[n] += len(windows.starts)
        out[:n] *= idf[:, None]
        return out

    basis = np.linalg.qr(weighed(sketch, n)[1])[0]
    weighted = (idf[:, None] * basis).astype(np.float32)

    def gram(column: pa.Array) -> np.ndarray:
        out = np.zeros((rank + 1, rank))
        for _, words, first in _chunk_words(column):
            sums = Windows(words, first, vocabulary).sums(weighted)
            out[:rank] += sums.T @ sums
            out[rank] += len(sums)
        return out

    all_texts, total = weighed(gram, rank)
    spread, turn = np.linalg.eigh(total)
    kept = spread > 1e-6 * max(spread[-1], 1e-12)
    turn = turn[:, kept] / np.sqrt(spread[kept])
    usual = np.sqrt(np.sum(turn * (all_texts[:rank] @ turn)) / max(all_texts[rank, 0], 1))
    return (weighted @ turn).astype(np.float32), usual


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def match_block(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """Matches of one block of items in all ``docs`` (``doc_id, text``)."""
    texts = docs.select("text")
    own = [word_hashes(t) for _, t in items]
    wholes, answers = [Sequence(w) for w in own], [Sequence(answer_words(t)) for _, t in items]
    vocabulary = Vocabulary(np.unique(np.concatenate(own)))
    counts = document_counts(texts, vocabulary)
    telling = counts[:-1] <= COMMON * counts[-1]
    common = [i for i, w in enumerate(own) if telling[vocabulary.find(np.unique(w))[1]].mean() < TELLING]
    vocabulary = Vocabulary(vocabulary.hashes[telling])
    idf = np.log((counts[-1] + 2) / (counts[:-1][telling] + 1))
    vectors, usual = latent_space(texts, pa.array([t for _, t in items]), vocabulary, idf)
    sums = np.stack([vectors[vocabulary.find(w)[1]].sum(axis=0) for w in own])
    wanted = _unit(sums).T.copy()
    # cosine of an item with a window that holds it among words of usual weight; an item of common words stands out less
    weight = np.linalg.norm(sums, axis=1)
    near = (NEAR * weight / np.hypot(weight, usual)).astype(np.float32)
    ids = [i for i, _ in items]
    names = ["doc_id", "item_id", "cosine", "overlap", "answer_overlap"]
    schema = T.StructType([docs.schema["doc_id"], T.StructField("item_id", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in names[2:])])

    def decide(near: np.ndarray, item: int) -> tuple[float, float] | None:
        """Shares of the item and of its answer among the words near a window, if they make a match."""
        overlap = wholes[item].share_in(near, PARAPHRASE)
        if overlap < PARAPHRASE:
            return None
        answer = answers[item].share_in(near)
        return (overlap, answer) if overlap >= VERBATIM or answer >= ANSWER else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, first in _chunk_words(batch.column(1)):
                windows = Windows(words, first, vocabulary)
                starts, ends = windows.starts, windows.ends
                cosines = _unit(windows.sums(vectors)) @ wanted
                candidates = cosines >= near
                docs_of = np.searchsorted(first, starts, "right") - 1
                for item in common:
                    reach = wholes[item].length
                    held = np.append(0, np.cumsum(wholes[item].holds(words)))
                    around = held[np.minimum(first[docs_of + 1], ends + reach)] - held[np.maximum(first[docs_of], starts - reach)]
                    candidates[:, item] = around >= PARAPHRASE * reach
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for window, item in zip(*np.divmod(np.flatnonzero(candidates), len(ids)), strict=True):
                    doc = int(docs_of[window])
                    reach = wholes[item].length  # an item may begin before the window or end after it
                    found = decide(words[max(first[doc], starts[window] - reach) : min(first[doc + 1], ends[window] + reach)], item)
                    if found:
                        best[doc, item] = max(best.get((doc, item), (0.0, 0.0, 0.0)), (found[0], found[1], float(cosines[window, item])))
                if best:
                    where = pa.array([row + doc for doc, _ in best])
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(where), pa.array([ids[i] for _, i in best], pa.int64()),
                        *(pa.array([v[k] for v in best.values()], pa.float64()) for k in (2, 0, 1)),
                    ], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id, item_id, cosine, overlap, answer_overlap``."""
    rows = ((r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").where("text is not null").toLocalIterator() if len(word_hashes(r["text"])))
    found = None
    for block in batched(rows, ITEMS):
        part = match_block(docs, list(block))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.where("false").selectExpr("doc_id", "0L item_id", "0D cosine", "0D overlap", "0D answer_overlap")
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
