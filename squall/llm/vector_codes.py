"""Product codes for vectors, by exact integer clustering.

Components become integers, and each vector is cut into four equal parts. A
part is coded by the nearest of its codebook's 256 entries, so a vector takes
four bytes. Codebooks start from the vectors with the smallest ids and improve
over a fixed number of rounds.

Vectors are sorted along a Hilbert curve and stored in flat blocks of
neighbours with their bounding boxes and sums. A round first compares entries
with boxes: an entry whose smallest distance to a box exceeds another's largest
one cannot be nearest to any vector in it. What is left is the block's
shortlist. A single entry takes the whole block by its stored sum; otherwise
the block's vectors are compared with the shortlist. Tasks hand on sums per
entry, so only codebooks of fixed size reach the driver.

All arithmetic is exact. Ties go to the entry with the lower index. Vectors
that are null, hold null or non-finite components, or are of another length than
most are left out. Components beyond +-16,384 are refused with an error,
because their squares would not stay exact. Null ids count as the largest;
repeated rows are coded once per row; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.config import read_table
from squall.llm.storage import saved, small

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 24  # of an integer component
BLOCK = 64  # vectors with one box
AXES, AXIS_BITS = 16, 4  # of the Hilbert curve: 64 bits in all


def integer_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` with usable vectors only, as ``values``: floor(1024 * x) of each component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(vector).isNotNull() & finite)
    common = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if common and common["n"] % PARTS:
        raise ValueError(f"vectors of {common['n']} components cannot be cut into {PARTS} equal parts")
    usable = usable.where(F.size(vector) == (common["n"] if common else 0))

    def whole(x: F.Column) -> F.Column:
        scaled = F.floor(x.cast("double") * SCALE)
        return F.when(F.abs(x) <= LARGEST // SCALE, scaled).otherwise(F.raise_error(F.lit(f"a vector component lies beyond +-{LARGEST // SCALE}")))

    return usable.withColumn("values", F.transform(vector, whole)).drop(vector)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (rows of integers below 2 ** bits) on a Hilbert curve through the grid."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrorings of each coarser cell
        low = (1 << level) - 1
        for axis in x:
            mirrored = (axis >> level & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(mirrored, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << np.uint64(1) | (axis >> level & 1).astype(np.uint64)
    return key


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sorted_blocks(vectors: DataFrame, first: np.ndarray) -> DataFrame:
    """Blocks of neighbouring vectors: ``keys`` (id and label of each), ``points``, ``low``, ``high`` and ``total``.

    ``first`` are vectors that tell the usual range of each axis.
    """
    width = first.shape[1]
    cuts = np.unique(np.arange(AXES) * width // AXES)
    sums = np.add.reduceat(first, cuts, axis=1)
    low, span = sums.min(axis=0), np.maximum(np.ptp(sums, axis=0), 1)
    top = (1 << AXIS_BITS) - 1

    def curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = (np.add.reduceat(_matrix(batch.column("values"), width), cuts, axis=1) - low) * top // span
            keys = hilbert_keys(np.clip(grid, 0, top), AXIS_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], [*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("values"), width)
            starts = np.arange(0, len(points), BLOCK)
            ends = pa.array(np.append(starts, len(points)).astype(np.int32))
            held = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([batch.column("id"), batch.column("label")], ["id", "label"]))
            packed = [pa.array([points[a : a + BLOCK].tobytes() for a in starts], pa.binary())]
            packed += [pa.array([row.tobytes() for row in how.reduceat(points, starts, axis=0)], pa.binary()) for how in (np.minimum, np.maximum, np.add)]
            yield pa.RecordBatch.from_arrays([held, *packed], ["keys", "points", "low", "high", "total"])

    kinds = vectors.schema
    placed = vectors.mapInArrow(curve, T.StructType([*kinds, T.StructField("place", T.LongType())]))
    placed = saved(placed, "vector-places").withColumn("row", F.monotonically_increasing_id())
    # many equal vectors share a place; the row number spreads them over partitions
    ordered = placed.repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    keys = T.ArrayType(T.StructType([kinds["id"], kinds["label"]]))
    blocks = T.StructType([T.StructField("keys", keys), *[T.StructField(c, T.BinaryType()) for c in ("points", "low", "high", "total")]])
    return saved(ordered.select("id", "label", "values").mapInArrow(pack, blocks), "vector-blocks")


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Indexes of the entries that can be nearest to a point inside the box."""
    near = np.maximum(np.maximum(low - entries, entries - high), 0)
    far = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return np.flatnonzero((near * near).sum(axis=1) <= (far * far).sum(axis=1).min())


def nearest(points: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry among those listed, and its squared distance."""
    some = entries[listed]
    beyond = (some * some).sum(axis=1) - 2 * (points @ some.T)  # squared distance less the point's own square
    best = beyond.argmin(axis=1)
    return listed[best], (points * points).sum(axis=1) + beyond[np.arange(len(points)), best]


def _each_block(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Block, part, the part's points, its sum and its shortlist."""
    depth = books.shape[2]
    for i, held in enumerate(zip(*(batch.column(c).to_pylist() for c in ("points", "low", "high", "total")), strict=True)):
        points, low, high, total = (np.frombuffer(b, np.int64).reshape(-1, PARTS, depth) for b in held)
        for part in range(PARTS):
            yield i, part, points[:, part], total[0, part], shortlist(low[0, part], high[0, part], books[part])


def improve(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry becomes the floored mean of the parts nearest to it."""
    shape = (*books.shape[:2], books.shape[2] + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for _, part, points, total, listed in _each_block(batch, books):
                if len(listed) == 1:
                    sums[part, listed[0], :-1] += total
                    sums[part, listed[0], -1] += len(points)
                else:
                    entry, _ = nearest(points, books[part], listed)
                    np.add.at(sums[part, :, :-1], entry, points)
                    sums[part, :, -1] += np.bincount(entry, minlength=shape[1])
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["cell", "value"])

    cells = blocks.select("points", "low", "high", "total").mapInArrow(run, "cell long, value long")
    sums = np.zeros(shape, np.int64)
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():  # one number per component and entry
        sums.ravel()[cell] = value
    used = sums[:, :, -1:] > 0
    return np.where(used, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), books)


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Sorted blocks of ``vectors`` (``id, label, values``) and the codebooks: part, entry, component."""
    first = np.array([r["values"] for r in vectors.orderBy(F.asc_nulls_last("id"), "values").select("values").limit(ENTRIES).collect()], np.int64)
    if not first.size:
        first = np.zeros((1, PARTS), np.int64)
    blocks = sorted_blocks(vectors, first)
    books = first.reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = improve(blocks, books)
    return blocks, books


def encode_vectors(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``id, label, code`` (one byte per part) and ``error``, the squared distance to the coded vector."""
    key = blocks.schema["keys"].dataType.elementType
    schema = T.StructType([*key, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("keys").offsets.to_numpy() - batch.column("keys").offsets[0].as_py()
            code, error = np.zeros((starts[-1], PARTS), np.uint8), np.zeros(starts[-1], np.int64)
            for i, part, points, _, listed in _each_block(batch, books):
                here = slice(starts[i], starts[i + 1])
                entry, apart = nearest(points, books[part], listed)
                code[here, part] = entry
                error[here] += apart
            ids, labels = batch.column("keys").flatten().flatten()
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)], schema.names)

    return blocks.mapInArrow(run, schema)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, the error of all with its label, and a digest of the codebooks."""
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), "label", "embedding")
    blocks, books = train_codebooks(integer_vectors(rows, "embedding"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = saved(encode_vectors(blocks, books), "vector-codes")
    by_label = small(saved(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
