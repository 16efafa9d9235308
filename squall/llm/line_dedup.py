"""Removal of passages that an earlier place of the corpus already holds.

A span is ``min_words`` words in a row, from any word on. Every span that also
stands earlier, by document id and position, is deleted, so a repeated passage
goes from its first word to its last, wherever lines and sentences end.

Spans are not compared one by one. Winnowing gives each the smallest
fingerprint inside it, and neighbours that share one form a place. Places with
equal words are settled as a whole; only where a fingerprint stands among
different words, at the edges of a repeated passage, are single spans compared.

Words compare with A-Z as lower case. Each word of a deleted span stays at its
first place in the corpus, and so does any text with no run of ``min_words``
words that stands earlier. Null and empty texts come back as they are. Rows
with equal id and text count as one document and get the same result; null ids
come last in the order, and different texts of one id follow a fixed order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.config import read_table
from squall.llm.storage import saved
from squall.llm.words import NOT_SPACE, chunks, content_hashes, span_hashes, split

MIN_WORDS = 50


def winnow(words: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of hashed ``words``, whose texts begin at ``first``: start word, end word and fingerprint.

    Fingerprints are hashes of half as many words as a span has; a span's is the
    leftmost smallest one inside it. Neighbouring spans with the same one form a
    place, so no span stands twice in a place.
    """
    size = -(-min_words // 2)
    if len(words) < min_words:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    chosen = np.arange(len(words) - size + 1)
    grams = content_hashes(words, chosen, chosen + size)
    width = 1
    while width <= min_words - size:
        step = min(width, min_words - size + 1 - width)
        left, right = chosen[:-step], chosen[step:]
        chosen = np.where(grams[right] < grams[left], right, left)
        width += step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(text[: len(chosen)] == text[min_words - 1 :])
    chosen = chosen[starts]
    new = np.append(True, chosen[1:] != chosen[:-1])[: len(chosen)]
    last = np.append(new[1:], True)[: len(chosen)]
    return starts[new], starts[last] + min_words, grams[chosen[new]]


def _places(df: DataFrame, min_words: int) -> DataFrame:
    """One row per place: its fingerprint, ``run`` (hash of its words), ``row_key, doc, start`` and ``length`` in words."""
    schema = T.StructType([T.StructField("gram", T.LongType()), T.StructField("run", T.LongType()), df.schema["row_key"], df.schema["doc"],
                           T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in chunks(batch.column(2)):
                found = split(data, offsets, NOT_SPACE)
                words = span_hashes(data, found.starts, found.ends)
                starts, ends, grams = winnow(words, found.first, min_words)
                of = np.searchsorted(found.first, starts, "right") - 1
                rows = pa.array(of + row)
                yield pa.RecordBatch.from_arrays([
                    pa.array(grams.view(np.int64)), pa.array(content_hashes(words, starts, ends).view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
                    pa.array((starts - found.first[of]).astype(np.int32)), pa.array((ends - starts).astype(np.int32)),
                ], schema.names)

    return df.select("row_key", "doc", "text").mapInArrow(run, schema)


def _spans(df: DataFrame, min_words: int) -> DataFrame:
    """The single spans of the ``places`` (``start, length``) of each text: ``span`` (hash of its words), ``row_key, doc, start``."""
    schema = T.StructType([T.StructField("span", T.LongType()), df.schema["row_key"], df.schema["doc"], T.StructField("start", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(3)
            held = places.flatten()
            ends = np.cumsum(places.value_lengths().to_numpy())
            begin, counts = held.field("start").to_numpy(), held.field("length").to_numpy() - min_words + 1
            for row, stop, data, offsets in chunks(batch.column(2)):
                found = split(data, offsets, NOT_SPACE)
                words = span_hashes(data, found.starts, found.ends)
                mine = np.arange(ends[row - 1] if row else 0, ends[stop - 1])
                n = counts[mine]
                of = np.repeat(np.searchsorted(ends, mine, "right"), n)
                within = np.repeat(begin[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
                starts = found.first[of - row] + within
                rows = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(content_hashes(words, starts, starts + min_words).view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(within.astype(np.int32))], schema.names)

    return df.select("row_key", "doc", "text", "places").mapInArrow(run, schema)


def _without(raw: np.ndarray, cuts: pa.StructArray) -> tuple[bytes, int]:
    """A text without the words of the given cuts and the white space after them, and how many words went."""
    words = split(raw, np.array([0, len(raw)]), NOT_SPACE)
    starts, lengths = cuts.field("start").to_numpy(), cuts.field("length").to_numpy()
    drop = np.zeros(len(words.starts) + 1, int)
    np.add.at(drop, starts, 1)
    np.add.at(drop, starts + lengths, -1)
    gone = np.cumsum(drop)[:-1] > 0
    edges = np.append(words.starts, len(raw))
    edges[0] = 0
    return raw[np.repeat(~gone, np.diff(edges))].tobytes(), int(gone.sum())


def _later(places: DataFrame, first: DataFrame, key: str) -> DataFrame:
    """``row_key, start, length`` of all places but the first of each key.

    ``first`` is read back from a table: the join then has plain shuffles on both
    sides, and Spark can split a key with very many places.
    """
    return places.join(first, key).where(F.col("at") > F.col("first")).select("at.row_key", "at.start", "length")


def remove_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``df``, the text without passages that stand earlier in the corpus, and ``removed_words``."""
    names = df.columns
    own = df.toDF(*[f"c{i}" for i in range(len(names))])  # helper columns then clash with none of the caller's
    doc, text = (own[f"c{names.index(c)}"] for c in (id_col, text_col))
    own = own.withColumn("row_key", F.xxhash64(doc, text))
    texts = own.select("row_key", doc.alias("doc"), text.alias("text"))
    at = F.struct(F.col("doc").isNull().alias("last"), "doc", "row_key", "start").alias("at")
    places = saved(_places(texts, min_words), "fingerprint-places")
    repeated = places.groupBy("gram").agg(F.count("*").alias("n"), (F.min("run") != F.max("run")).alias("mixed")).where("n > 1")
    matched = saved(places.join(saved(repeated.select("gram", "mixed"), "repeated-fingerprints"), "gram").select("run", "mixed", "length", at), "matched-places")
    first = saved(matched.groupBy("run", "mixed", "length").agg(F.min("at").alias("first")), "first-places")
    edges = first.where("mixed").groupBy("first.row_key").agg(F.collect_list(F.struct("first.start", "length")).alias("places"))
    spans = saved(_spans(texts.join(edges, "row_key"), min_words).select("span", F.lit(min_words).alias("length"), at), "edge-spans")
    first_spans = saved(spans.groupBy("span").agg(F.min("at").alias("first"), F.max("at").alias("latest")).where("first <> latest").select("span", "first"), "first-spans")
    later = _later(matched, first.select("run", "first"), "run").unionByName(_later(spans, first_spans, "span"))
    later = later.groupBy("row_key").agg(F.collect_set(F.struct("start", "length")).alias("cut"))
    kinds = [own.schema[f"c{i}"] for i in range(len(names))]
    schema = T.StructType([*kinds, T.StructField("removed_words", T.LongType())])
    where = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, cuts = batch.columns[:-1], batch.column(batch.num_columns - 1)
            removed = np.zeros(len(batch), np.int64)
            if cuts.null_count < len(batch):
                texts = columns[where].to_pylist()
                for i, cut in enumerate(cuts):
                    if cut.is_valid:
                        rest, removed[i] = _without(np.frombuffer(texts[i].encode(), np.uint8), cut.values)
                        texts[i] = rest.decode()
                columns[where] = pa.array(texts, columns[where].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], schema.names)

    done = own.join(later, "row_key", "left").select(*[k.name for k in kinds], "cut").mapInArrow(run, schema)
    return done.toDF(*names, "removed_words")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier document, or place in it, holds."""
    done = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "text", "removed_words")
