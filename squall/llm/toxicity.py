"""Toxicity scores from a classifier that must not react to who is mentioned.

The model is a logistic regression on which words, and which word beginnings,
a text holds. Training also sees each labelled text that names a group of
people with the name swapped for another of its kind, and is penalised for
every change of score between the two. A neutral mention of a group therefore
earns no weight of its own, while insults keep theirs.

The model is fitted on all labelled rows, where they lie: tasks count features
and add up the slope of the loss, and only these sums meet. Every text is scored
whole. Null and empty texts get the model's base score. Rows without a label, or
with a null id, never train.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.config import read_table
from squall.llm.storage import saved, small
from squall.llm.words import ALNUM, chunks, mix, span_hashes, split

# Names of groups of people; within a line each can stand for any other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)
_FOLLOWING = {a: b for kind in IDENTITY_TERMS for a, b in zip(kind, kind[1:] + kind[:1], strict=True)}
BEGINNINGS = (4, 5, 6)  # bytes
MAX_FEATURES = 1_024
LEAST_GAIN = 11  # of one degree of freedom: chance passes it once in about a thousand features
SHRINK = 1e-3
SWAP_PENALTY = 4.0
ROWS = 1_000  # whose features a task holds at once
ROUNDS = 100  # at most; each reads the features of all labelled texts once
CUTOFF = 0.7


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature hash) of every word and word beginning."""
    words = split(data, offsets, ALNUM)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    ends = [words.ends] + [np.minimum(words.ends, words.starts + n) for n in BEGINNINGS]
    return np.tile(rows, len(ends)), np.concatenate([span_hashes(data, words.starts, e) + np.uint64(i) for i, e in enumerate(ends)])


def swap_identities(text: str) -> str:
    """Each identity term replaced by the next of its kind; other words stay."""
    return " ".join(_FOLLOWING.get(w.lower().strip(".,;:!?"), w) for w in text.split())


@dataclass
class Model:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    base: float

    def score(self, texts: pa.Array) -> np.ndarray:
        near = np.zeros(1 << 20, bool)  # most words are in no feature; this tells so at one look
        near[self.features >> np.uint64(44)] = True
        out = np.empty(len(texts))
        for row, stop, data, offsets in chunks(texts, 1 << 20):
            rows, found = text_features(data, offsets)
            keep = near[found >> np.uint64(44)]
            out[row:stop] = self.base + self._sums(rows[keep], found[keep], stop - row)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))

    def _sums(self, rows: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
        held, at = _held(rows, found, self.features)
        return np.bincount(held, self.weights[at], n) if len(at) else np.zeros(n)


def _held(rows: np.ndarray, found: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place in ``features``) of the known features, in order; a repeated one counts once."""
    if not len(features):
        return rows[:0], rows[:0]
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    hit = features[at] == found
    once = np.unique(rows[hit] * len(features) + at[hit])
    return once // len(features), once % len(features)


def _count_holders(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """How many texts of a batch (``text, toxic``), and how many toxic ones, hold each feature, chunk by chunk."""
    toxic = batch.column(1).to_numpy(zero_copy_only=False)
    for first, _, data, offsets in chunks(batch.column(0), 1 << 20):
        rows, found = text_features(data, offsets)
        once = np.unique(found ^ mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
        names, at, holders = np.unique(found[once], return_inverse=True, return_counts=True)
        among_toxic = np.bincount(at, toxic[rows[once] + first], len(names)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(among_toxic), pa.array(holders)], ["feature", "among_toxic", "holders"])


def _gain(among_toxic, holders, share: float):
    """How far the toxic share among a feature's holders is from chance, for arrays and columns alike."""
    return (among_toxic - holders * share) ** 2 / (holders * (share * (1 - share)) + 1)


def _by_hash(counts: pa.Table) -> pa.Table:
    return counts.take(np.argsort(counts.column("feature").to_numpy().view(np.uint64)))


def _feature_lists(texts: pa.Array, features: np.ndarray) -> pa.Array:
    """Places in ``features`` of what each text holds."""
    parts = [pa.array([], pa.list_(pa.int32()))]
    for first, stop, data, offsets in chunks(texts, 1 << 20):
        rows, at = _held(*text_features(data, offsets), features)
        cuts = np.searchsorted(rows, np.arange(stop - first + 1)).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(cuts, pa.array(at.astype(np.int32))))
    return pa.concat_arrays(parts)


def _examples(batch: pa.RecordBatch, features: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What training needs of a batch (``text, toxic``): features before and after the swap of identity terms, chunk by chunk."""
    for first, stop, _, _ in chunks(batch.column(0), 1 << 20):
        column, toxic = (c.slice(first, stop - first) for c in batch.columns)
        texts = column.to_pylist()
        swapped = [swap_identities(t) for t in texts]
        names_group = [s != " ".join(t.split()) for s, t in zip(swapped, texts, strict=True)]
        after = pa.array([s if named else "" for s, named in zip(swapped, names_group, strict=True)], pa.string())
        yield pa.RecordBatch.from_arrays([toxic, _feature_lists(column, features), pa.array(names_group), _feature_lists(after, features)], ["toxic", "held", "names_group", "swapped"])


def _loss_parts(batch: pa.RecordBatch, at: np.ndarray, share: float) -> np.ndarray:
    """Two rows of sums over examples: their loss and its slope by base and weights; the loss of swaps, their number and the slope by weights."""
    toxic, held, names_group, swapped = batch.columns
    toxic, named, n, size = toxic.to_numpy(zero_copy_only=False), names_group.to_numpy(zero_copy_only=False), len(batch), len(at) - 1
    (row, place), (row_after, place_after) = ((pc.list_parent_indices(c).to_numpy(), c.flatten().to_numpy()) for c in (held, swapped))
    score = np.bincount(row, at[1 + place], n)
    change = np.where(named, score - np.bincount(row_after, at[1 + place_after], n), 0)
    score = score + at[0]  # counts of no features at all are integers
    weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    error = weight * (1 / (1 + np.exp(-np.clip(score, -500, 500))) - toxic)
    return np.array([
        [weight @ (np.logaddexp(0, score) - toxic * score), error.sum(), *np.bincount(place, error[row], size)],
        [change @ change / 2, named.sum(), *(np.bincount(place, change[row], size) - np.bincount(place_after, change[row_after], size))],
    ])


def _lowest(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Where a convex ``loss``, given with its slope, is least, by limited-memory BFGS; ``scale`` is a first guess of the inverse curvature."""
    value, slope = loss(at)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(ROUNDS):
        way, shares = slope, []
        for moved, turned in reversed(steps):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        way = way * scale
        for (moved, turned), part in zip(steps, reversed(shares), strict=True):
            way = way + (part - turned @ way / (moved @ turned)) * moved
        length = 1.0
        while (found := loss(at - length * way))[0] > value - 1e-4 * length * (way @ slope) and length > 1e-6:
            length /= 2
        if found[0] >= value:
            break
        moved, turned = -length * way, found[1] - slope
        steps = [*steps[-19:], (moved, turned)] if moved @ turned > 0 else steps
        done = value - found[0] < 1e-5 * value
        at, (value, slope) = at + moved, found
        if done:
            break
    return at


def _constant(n: int, n_toxic: int) -> Model:
    """The model of labels that nothing tells apart."""
    rate = n_toxic / n if 0 < n_toxic < n else (n_toxic + 1) / (n + 2)
    return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))


def _descend(counts: pa.Table, n: int, n_toxic: int, total: Callable[[np.ndarray], np.ndarray], swap_penalty: float) -> Model:
    """Weights of the features in ``counts``; ``total`` adds up ``_loss_parts`` of all examples."""
    share = n_toxic / n
    among_toxic, holders = (counts.column(c).to_numpy() for c in ("among_toxic", "holders"))

    def loss(at: np.ndarray) -> tuple[float, np.ndarray]:
        own, swaps = total(at)
        penalty = swap_penalty / max(swaps[1], 1)
        slope = own[1:] / n
        slope[1:] += penalty * swaps[2:] + SHRINK * at[1:]
        return own[0] / n + penalty * swaps[0] + SHRINK * (at[1:] @ at[1:]) / 2, slope

    curvature = (among_toxic / share + (holders - among_toxic) / (1 - share)) / (8 * n) + SHRINK
    at = _lowest(loss, np.zeros(len(counts) + 1), 1 / np.append(0.25, curvature))
    return Model(counts.column("feature").to_numpy().view(np.uint64), at[1:], float(at[0]))


def fit(texts: list[str], labels: np.ndarray, swap_penalty: float = SWAP_PENALTY) -> Model:
    """Logistic regression on the features that tell the labels apart best, for texts in memory.

    ``swap_penalty`` weighs the squared change of a text's log-odds when its
    identity terms are swapped.
    """
    n, n_toxic = len(texts), int(np.sum(labels))
    if not 0 < n_toxic < n:
        return _constant(n, n_toxic)
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(np.asarray(labels, np.int32))], ["text", "toxic"])
    counts = pa.Table.from_batches(_count_holders(batch)).group_by("feature").aggregate([("among_toxic", "sum"), ("holders", "sum")])
    counts = counts.rename_columns(["feature", "among_toxic", "holders"])
    gains = _gain(counts.column("among_toxic").to_numpy(), counts.column("holders").to_numpy(), n_toxic / n)
    best = np.argsort(-gains, kind="stable")[: min(MAX_FEATURES, int((gains >= LEAST_GAIN).sum()))]
    counts = _by_hash(counts.take(best))
    if not len(counts):
        return _constant(n, n_toxic)
    examples = list(_examples(batch, counts.column("feature").to_numpy().view(np.uint64)))
    return _descend(counts, n, n_toxic, lambda at: sum(_loss_parts(e, at, n_toxic / n) for e in examples), swap_penalty)


def fit_on_labels(docs: DataFrame, labels: DataFrame, usable: Column | None = None, swap_penalty: float = SWAP_PENALTY) -> Model:
    """The model of ``fit`` for all labelled rows of ``docs``.

    ``usable`` tells by ``doc_id`` which labels may be learnt from.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)")
    known = (known if usable is None else known.where(usable)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(small(saved(known, "known-labels")), "doc_id")
    rows = saved(rows.select("text", "toxic"), "labelled-texts")
    n, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return _constant(n, n_toxic)
    share = n_toxic / n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_holders(batch)

    held = rows.mapInArrow(count, "feature long, among_toxic long, holders long").groupBy("feature")
    held = held.agg(F.sum("among_toxic").alias("among_toxic"), F.sum("holders").alias("holders"))
    gain = _gain(F.col("among_toxic"), F.col("holders"), share)
    counts = _by_hash(held.where(gain >= LEAST_GAIN).orderBy(gain.desc(), "feature").limit(MAX_FEATURES).toArrow())
    if not len(counts):
        return _constant(n, n_toxic)
    features = counts.column("feature").to_numpy().view(np.uint64)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _examples(batch, features)

    examples = saved(rows.mapInArrow(prepare, "toxic int, held array<int>, names_group boolean, swapped array<int>"), "training-examples")
    examples = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)  # each task hands on one sum

    def total(at: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = np.zeros((2, len(at) + 1))
            for batch in batches:
                for first in range(0, len(batch), ROWS):
                    part += _loss_parts(batch.slice(first, ROWS), at, share)
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["part"])

        return sum(np.frombuffer(r["part"]) for r in examples.mapInArrow(run, "part binary").collect()).reshape(2, -1)

    return _descend(counts, n, n_toxic, total, swap_penalty)


def score_texts(df: DataFrame, model: Model, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``toxicity``, the model's score from 0 to 1."""
    schema = T.StructType([*(df.schema[c] for c in keep), T.StructField("toxicity", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(model.score(batch.column(0)))], schema.names)

    return df.select(F.col(text_col).alias("scored text"), *keep).mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Every third document by checksum is kept from training, to measure the model on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the third of them that no label was learnt from."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    return score_texts(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= CUTOFF).cast("int").alias("predicted")
    )
