"""Piece encoding and decoding through a table of distinct words.

The model's pieces never cross a space marker, so a text's ids are the ids of
its marked words, one after another. Each task keeps a table of the distinct
marked words it has met, segments every new one once, and joins the ids back
by position. The table is rebuilt when it reaches its bound, so memory stays
flat on any input.

Null and empty texts have no ids and decode to an empty text. Every input row
gives one output row, repeated ids included; other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.config import read_table

TABLE_WORDS = 400_000
MARK = "▁"
_RUNS = re.compile(" +[^ ]*")


def model_bytes(df: DataFrame, path: str) -> bytes:
    """The model file, read through Spark so that any store works; one file of fixed size."""
    return bytes(df.sparkSession.read.format("binaryFile").load(path).select("content").first()[0])


def _marked_words(text: str) -> list[str]:
    """Each run of spaces with the word after it, the marker in front of the text included."""
    text = " " + text.replace(MARK, " ")
    if "  " in text or text[-1] == " ":
        return _RUNS.findall(text)
    return [" " + w for w in text[1:].split(" ")]


class WordTable:
    """Ids and decoded text of every distinct marked word met so far."""

    def __init__(self, model: bytes, limit: int = TABLE_WORDS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.limit = limit
        self.ids: dict[str, bytes] = {}
        self.back: dict[str, str] = {}

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.ids]
        if len(self.ids) + len(new) > self.limit:
            self.ids.clear()
            self.back.clear()
            new = list(words)
        # the encoder puts one marker in front by itself, and the decoder takes it away again
        coded = self.model.encode([w[1:] for w in new], num_threads=1)
        alone = [self.model.piece_to_id(MARK)]  # a lone marker, which the encoder gives for no text
        coded = [ids or alone for ids in coded]
        for word, ids, text in zip(new, coded, self.model.decode(coded, num_threads=1), strict=True):
            self.ids[word] = np.array(ids, np.int32).tobytes()
            self.back[word] = " " + text

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text, its ids as packed 32-bit integers and the text they decode to."""
        marked = [_marked_words(t) if t else [] for t in texts]
        self.learn(set().union(*marked))
        ids, back = self.ids.__getitem__, self.back.__getitem__
        return [(b"".join(map(ids, words)), "".join(map(back, words))[1:]) for words in marked]


def encode_texts(df: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``ids`` (array of piece ids) and ``decoded`` (the ids as text again)."""
    model = model_bytes(df, model_path)
    kind = df.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, kind), T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                done = table.encode(part.column(1).to_pylist())
                ends = np.cumsum([0] + [len(ids) // 4 for ids, _ in done]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(i for i, _ in done), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array([t for _, t in done], pa.string())], [id_col, "ids", "decoded"])

    return df.select(id_col, text_col).mapInArrow(run, schema)


def token_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests per document, to compare two encodings of a corpus without storing them.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256`` the decoded text.
    """
    docs = read_table(spark, data_dir, "documents")
    coded = encode_texts(docs, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
