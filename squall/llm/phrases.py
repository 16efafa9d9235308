"""Frequent phrases and how strongly their words attract each other, per language.

Texts are cut into pieces at punctuation and line breaks, and pieces into words.
Every run of up to ``longest`` words inside a piece gets a Rabin-Karp fingerprint
from numpy prefix polynomials. Fingerprints meet by shuffle, packed and counted
beforehand, each with a pointer to a document that holds the phrase. Only those
that reach the minimum count are read back as text from these documents.

- A second hash travels along. Where one fingerprint covers several phrases, the
  second hashes differ, and those phrases are counted again as text. So counts
  are exact.
- A phrase can only be frequent if its parts are. Runs of three words and more
  are counted only where a bit map of the frequent shorter runs allows them. The
  map has a fixed largest size; when full it lets more through and drops nothing.

Null texts are empty, and texts without words add nothing. A null language is
``und``. Repeated rows and ids count once per row. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.config import read_table
from squall.llm.storage import saved, small
from squall.llm.words import LOWER, byte_class, chunks, content_hashes, mix, span_hashes, split

BREAKS = byte_class((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
IN_WORD = ~(BREAKS | byte_class((0x09, 0x09), (0x20, 0x20)))
NO_LANGUAGE = "und"
NO_ID = np.iinfo(np.int64).max  # stands for a null document id

TEXT_BYTES = 1 << 19  # of texts hashed at once; a single longer text is still hashed whole
HELD = 600_000  # runs of words that a task counts before it hands them on
RANGE_RUNS = 1_000_000  # distinct runs in one range of fingerprints, about
BROADCAST_RUNS = 4_000_000  # frequent runs that a join may ship to every executor: 32 MB
LARGEST_MAP = 27  # bits of the largest bit map's size: 16 MB
_SECOND = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


class Runs:
    """Runs of 1 to ``longest`` words of a chunk of texts, as fingerprints."""

    def __init__(self, languages: pa.Array, data: np.ndarray, offsets: np.ndarray, bits: int = 64):
        self.data, self.words = data, split(data, offsets, IN_WORD)
        self.keep = np.uint64((1 << 64) - (1 << (64 - bits)))
        starts, ends = self.words.starts, self.words.ends
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.words.first))
        self.piece = np.cumsum(BREAKS[data])[starts]
        _, _, names, ends_of = next(chunks(languages, 1 << 40))
        self.language = span_hashes(names, ends_of[:-1], ends_of[1:], fold_case=False)[self.row]
        self.first = span_hashes(data, starts, ends)
        self.second = content_hashes(_SECOND[data], starts, ends)

    def starts(self, size: int) -> np.ndarray:
        """First words of the runs of ``size`` words that lie inside one piece."""
        last = len(self.row) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero((self.piece[:last] == self.piece[size - 1 :]) & (self.row[:last] == self.row[size - 1 :]))

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        return mix(content_hashes(self.first, at, at + size) ^ self.language[at]) & self.keep

    def checks(self, at: np.ndarray, size: int) -> np.ndarray:
        return (content_hashes(self.second, at, at + size) >> np.uint64(32)).astype(np.uint32)

    def text(self, at: int, size: int) -> str:
        """The run's words in lower case (A to Z only), one blank between them."""
        words = (LOWER[self.data[a:b]].tobytes() for a, b in zip(self.words.starts[at : at + size], self.words.ends[at : at + size], strict=True))
        return b" ".join(words).decode()


def _allowed(seen: np.ndarray, runs: Runs, size: int) -> np.ndarray:
    """Starts of runs whose both parts of one word less are in the bit map ``seen``."""
    at = runs.starts(size)
    for shift in (0, 1):
        at = at[in_map(seen, runs.fingerprints(at + shift, size - 1))]
    return at


def in_map(seen: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints >> np.uint64(64 - (len(seen) * 64).bit_length() + 1)
    return (seen[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_map(prints: DataFrame) -> np.ndarray:
    """A map of the fingerprints in ``print``: 16 bits for each, up to a fixed largest size."""
    size = min(LARGEST_MAP, max(10, (16 * prints.count()).bit_length()))
    place = F.shiftrightunsigned("print", 64 - size)
    words = prints.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - size}) & 63 as int))")).alias("bits"))
    table = words.toArrow()
    seen = np.zeros(1 << (size - 6), np.uint64)
    seen[table.column("at").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return seen


def _counted(prints: np.ndarray, checks: np.ndarray, pointers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct fingerprints with the smallest and largest second hash, the smallest pointer and the total count."""
    order = np.argsort(prints)
    prints = prints[order]
    at = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
    checks = checks[order]
    return prints[at], np.minimum.reduceat(checks, at), np.maximum.reduceat(checks, at), np.minimum.reduceat(pointers[order], at), np.add.reduceat(counts[order], at)


def count_runs(docs: DataFrame, sizes: tuple[int, ...], total_words: int, least: int, seen: np.ndarray | None = None, bits: int = 64) -> DataFrame:
    """Frequent runs: ``print``, its second hash ``check``, ``n``, ``doc_id`` of a document that holds one, and ``mixed`` for several phrases in one fingerprint."""
    ranges = max(0, (total_words * len(sizes) // RANGE_RUNS).bit_length())

    def hand_on(ids: list[np.ndarray], held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        names = np.concatenate(ids)
        prints, checks, owners = (np.concatenate(c) for c in zip(*held, strict=True))
        # documents by size of their id: the smallest number is then the smallest id
        order = np.argsort(names, kind="stable")
        rank = np.empty(len(names), np.uint32)
        rank[order] = np.arange(len(names), dtype=np.uint32)
        prints, low, high, pointer, n = _counted(prints, checks, rank[owners], np.ones(len(prints), np.uint32))
        n = n.astype(np.uint32)  # sums are wider
        twice = np.flatnonzero(low != high)  # a second entry carries the other second hash
        prints = np.concatenate((prints, prints[twice]))
        low, pointer, n = np.concatenate((low, high[twice])), np.concatenate((pointer, pointer[twice])), np.concatenate((n, np.zeros(len(twice), np.uint32)))
        part = (prints >> np.uint64(64 - ranges)).astype(np.int64) if ranges else np.zeros(len(prints), np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.unique(part))
        parts = [np.split(c[order], cuts[1:]) for c in (prints, low, pointer, n)]
        used = [np.unique(p, return_inverse=True) for p in parts[2]]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.unique(part)), *[pa.array([v.tobytes() for v in c], pa.binary()) for c in (parts[0], parts[1], [u[1].astype(np.uint32) for u in used], parts[3], [names[np.argsort(names, kind="stable")][u[0]] for u in used])]],
            ["range", "prints", "checks", "pointers", "counts", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, documents, waiting = [], [], 0, 0
        for batch in batches:
            for row, stop, data, offsets in chunks(batch.column("text"), TEXT_BYTES):
                runs = Runs(batch.column("lang").slice(row, stop - row), data, offsets, bits)
                for size in sizes:
                    at = runs.starts(size) if seen is None else _allowed(seen, runs, size)
                    held.append((runs.fingerprints(at, size), runs.checks(at, size), (runs.row[at] + documents).astype(np.uint32)))
                    waiting += len(at)
                ids.append(np.array(batch.column("doc_id").slice(row, stop - row)))  # a copy, so that the batch can go
                documents += stop - row
                if waiting >= HELD:
                    yield hand_on(ids, held)
                    ids, held, documents, waiting = [], [], 0, 0
        if waiting:
            yield hand_on(ids, held)

    def add_up(rows: pa.Table) -> pa.Table:
        columns = {c: rows.column(c).to_pylist() for c in ("prints", "checks", "pointers", "counts", "ids")}
        kinds = {"prints": np.uint64, "checks": np.uint32, "counts": np.uint32}
        prints, checks, counts = (np.concatenate([np.frombuffer(b, kind) for b in columns[c]]) for c, kind in kinds.items())
        pointers = np.concatenate([np.frombuffer(i, np.int64)[np.frombuffer(p, np.uint32)] for i, p in zip(columns["ids"], columns["pointers"], strict=True)])
        prints, low, high, pointers, counts = _counted(prints, checks, pointers, counts.astype(np.int64))
        often = counts >= least
        return pa.table({"print": prints[often].view(np.int64), "check": low[often].view(np.int32), "n": counts[often], "doc_id": pointers[often], "mixed": (low != high)[often]})

    packed = docs.mapInArrow(run, "range long, prints binary, checks binary, pointers binary, counts binary, ids binary")
    return packed.groupBy("range").applyInArrow(add_up, "print long, check int, n long, doc_id long, mixed boolean")


def _spell(docs: DataFrame, sizes: tuple[int, ...], bits: int) -> DataFrame:
    """``print, check, lang, phrase, size`` for each document's ``wanted`` fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for row, stop, data, offsets in chunks(batch.column("text"), TEXT_BYTES):
                languages = batch.column("lang").slice(row, stop - row)
                runs, lists = Runs(languages, data, offsets, bits), batch.column("wanted").slice(row, stop - row)
                owner = np.repeat(np.arange(stop - row, dtype=np.uint64), np.diff(lists.offsets.to_numpy()))
                wanted = np.unique(lists.flatten().to_numpy().view(np.uint64) ^ mix(owner + np.uint64(1)))
                for size in sizes:
                    at = runs.starts(size)
                    prints = runs.fingerprints(at, size)
                    here = np.flatnonzero(np.isin(prints ^ mix(runs.row[at].astype(np.uint64) + np.uint64(1)), wanted))
                    checks = runs.checks(at[here], size)
                    once = np.unique(prints[here] ^ mix(checks.astype(np.uint64)), return_index=True)[1]
                    found += [(p, c, languages[int(runs.row[i])].as_py(), runs.text(i, size), size) for p, c, i in zip(
                        prints[here[once]].view(np.int64).tolist(), checks[once].view(np.int32).tolist(), at[here[once]].tolist(), strict=True)]
            columns = zip(*found, strict=True) if found else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["print", "check", "lang", "phrase", "size"])

    return docs.select("lang", "text", "wanted").mapInArrow(run, "print long, check int, lang string, phrase string, size int")


def _recount(docs: DataFrame, sizes: tuple[int, ...], mixed: DataFrame, least: int, bits: int) -> DataFrame:
    """``lang, phrase, size, n`` by text, for fingerprints that cover several phrases."""
    seen = bit_map(mixed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in chunks(batch.column("text"), TEXT_BYTES):
                languages = batch.column("lang").slice(row, stop - row)
                runs = Runs(languages, data, offsets, bits)
                for size in sizes:
                    at = runs.starts(size)
                    prints = runs.fingerprints(at, size)
                    hit = in_map(seen, prints)
                    at, prints = at[hit], prints[hit]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(prints.view(np.int64)), languages.take(pa.array(runs.row[at])), pa.array([runs.text(i, size) for i in at], pa.string()), pa.array(np.full(len(at), size, np.int32))],
                        ["print", "lang", "phrase", "size"])

    spelt = docs.select("lang", "text").mapInArrow(run, "print long, lang string, phrase string, size int")
    counted = spelt.groupBy("print", "lang", "phrase", "size").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return counted.join(mixed, "print", "left_semi").select("lang", "phrase", "size", "n")


def language_words(docs: DataFrame) -> DataFrame:
    """``lang, words``: how many words the texts of each language have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in chunks(batch.column("text"), TEXT_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(row, stop - row), pa.array(np.diff(split(data, offsets, IN_WORD).first))], ["lang", "words"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, words long").groupBy("lang").agg(F.sum("words").alias("words"))


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words found ``least`` times or more, and the words of each language.

    The first table has ``lang, phrase, size, n``. Fewer ``bits`` shorten the
    fingerprints; the result stays the same.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).cast("long").alias("doc_id"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = saved(language_words(docs), "language-words")
    total = words.agg(F.sum("words")).first()[0] or 0
    sizes = tuple(range(1, longest + 1))
    runs = last = saved(count_runs(docs, sizes[:2], total, least, bits=bits), "word-runs")
    for size in sizes[2:]:
        last = saved(count_runs(docs, (size,), total, least, bit_map(last), bits), "word-runs")
        runs = runs.unionByName(last)
    lists = runs.where("not mixed").groupBy("doc_id").agg(F.collect_list("print").alias("wanted"))
    lists = F.broadcast(lists) if runs.count() <= BROADCAST_RUNS else lists
    spelt = _spell(docs.join(lists, "doc_id"), sizes, bits).dropDuplicates(["print", "check"])
    found = spelt.join(runs.where("not mixed"), ["print", "check"]).select("lang", "phrase", "size", "n")
    mixed = runs.where("mixed").select("print")
    if not mixed.isEmpty():
        # a phrase of another length may share the fingerprint and be known already
        found = found.unionByName(_recount(docs, sizes, mixed, least, bits)).dropDuplicates(["lang", "phrase"])
    return saved(found, "phrases"), words


def collocations(phrases: DataFrame, words: DataFrame, longest: int = 3, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by their weakest cut.

    A cut after the first k words compares the phrase's count a with those of
    its parts, l and r: floor(1,000,000 * a * a / (l * r)). Phrases that mostly
    stand inside a longer candidate (half of the time or more) are left out.
    """
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    candidates = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    inner = [(start, size) for size in range(2, longest) for start in range(longest - size + 1)]
    inside = F.filter(F.array(*[F.when(F.col("size") >= F.lit(start + size), F.struct(F.lit(size).alias("k"), F.array_join(F.slice("words", start + 1, size), " ").alias("phrase"))) for start, size in inner]), lambda p: p.isNotNull())
    longer = candidates.where("size > 2").select("lang", F.explode(inside).alias("p"), "a", "size").where("p.k < size")
    covered = longer.groupBy("lang", F.col("p.phrase").alias("phrase")).agg(F.max("a").alias("covering"))
    open_ = candidates.join(covered, ["lang", "phrase"], "left").where("covering is null or 100 * covering < 50 * a").drop("covering")
    cuts = open_.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"), F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("tail"))
    weighed = cuts.join(part.toDF("lang", "head", "l"), ["lang", "head"]).join(part.toDF("lang", "tail", "r"), ["lang", "tail"])
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')})")
    weakest = weighed.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(small(words), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("words").alias("n"), F.col("cut.score").alias("score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of two and three words in each language of the documents."""
    return collocations(*frequent_phrases(read_table(spark, data_dir, "documents")))
