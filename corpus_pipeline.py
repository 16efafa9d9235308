"""From raw documents to token ids: the corpus preparation job.

Toxic documents go, passages that stand earlier in the corpus go, one document
of each near-duplicate class stays, documents that hold benchmark items go,
and what is left is encoded. Each stage takes the documents its predecessor
kept, written and read again, so a lost executor never repeats earlier stages.

Documents without text stay and get no tokens. Rows without an id are never
removed by id: only the toxicity and passage stages can drop them. Columns beyond
those of the documents are kept up to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.config import read_table
from squall.llm.decontamination import find_leaks
from squall.llm.line_dedup import remove_repeated_passages
from squall.llm.shingle_join import near_duplicate_classes
from squall.llm.storage import saved, small
from squall.llm.tokenizing import encode_texts
from squall.llm.toxicity import CUTOFF, fit_on_labels, score_texts


def _without(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    """``docs`` but those whose id is in ``ids``; documents without an id stay."""
    return docs.join(small(saved(ids.select("doc_id").distinct(), label)), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity cutoff, by a model fitted on the labelled ones."""
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return score_texts(docs, model, docs.columns).where(F.col("toxicity") < CUTOFF).drop("toxicity")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier; those that held nothing else go."""
    done = remove_repeated_passages(docs)
    left = done.where((F.col("removed_words") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col("removed_words") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class; of rows that share an id, one."""
    kept = _without(docs, near_duplicate_classes(docs).where("component_id <> doc_id"), "near-duplicates")
    again = small(saved(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids"))
    once = kept.join(again, "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")), "leaks")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop repeated passages", drop_repeated_passages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus; each stage is written to the shared folder before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
