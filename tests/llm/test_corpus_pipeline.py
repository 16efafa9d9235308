"""The corpus preparation job as a whole, on landed tables with planted rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LEAK, COPY, NEAR, BARE, EMPTY = range(900_001, 900_006)


@pytest.fixture(scope="module")
def planted(spark, sf001, tmp_path_factory):
    """The landed tables with a row loaded twice, copies, a benchmark leak and rows without text."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs, labels, benchmark = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels", "benchmark"))
    toxic = [r["doc_id"] for r in labels.where("toxic = 1").collect()]
    long = docs.where(~F.col("doc_id").isin(toxic) & (F.size(F.split("text", " ")) > 150))
    one = long.orderBy("doc_id").first()
    words = one["text"].split(" ")
    words[::40] = ["changed"] * len(words[::40])  # no run of 50 words stays, so only similarity can tell
    item = benchmark.orderBy("item_id").first()["text"]
    other = long.orderBy(F.desc("doc_id")).first()
    texts = [(LEAK, f"{' '.join(other['text'].split(' ')[:40])} {item}"), (COPY, one["text"]), (NEAR, " ".join(words)), (BARE, None), (EMPTY, "")]
    more = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    rows = docs.unionByName(docs.where(F.col("doc_id") == one["doc_id"])).unionByName(more, allowMissingColumns=True)
    rows.withColumn("key", F.lit("extra")).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return folder, one["doc_id"], toxic


def test_every_decision_takes_effect_and_clean_documents_stay(spark, planted):
    folder, twice, toxic = planted
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()]
    assert len(left) == len(set(left)) and twice in left
    assert not {LEAK, COPY, NEAR} & set(left) and {BARE, EMPTY} <= set(left)
    clean = {r["doc_id"] for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0").collect()}
    judged_clean = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, folder).select("doc_id").collect()}
    rejected = {r["doc_id"] for r in docs.select("doc_id").collect()} - judged_clean
    assert not rejected & set(left)
    assert len(rejected & set(toxic)) > len(toxic) / 2 and len(rejected & clean) <= 0.02 * len(clean)
    assert len(left) > 0.75 * docs.select("doc_id").distinct().count()


def test_stages_keep_the_columns_and_take_empty_tables(spark, planted):
    folder = planted[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, folder)
        assert done.columns == docs.columns and done.count() == 0
    assert corpus_pipeline.encode_documents(spark, docs, folder).count() == 0
