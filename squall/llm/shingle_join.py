"""Near-duplicate classes: documents linked by Jaccard similarity of their word 5-grams, exactly.

The search works on a token-group matrix. Similar documents form groups, a
group is known by the union of its tokens, and a document can only link with
a group that holds at least three quarters of its tokens.

1. With every document as its own group, the matrix tells how many tokens of
   each document stand elsewhere. Most documents fail the bound and are done.
2. The rest are grouped by shared minimum hashes. Inside a group every
   possible link is tested.
3. The matrix of these groups shows which of them other groups overlap enough.
   Only those are opened: their documents join on their rarest shared tokens.
   One document of each class found so far goes first. The others then meet only
   documents of classes that are still apart, and classes are compared as wholes
   before their documents are.

Each bound is necessary for a link, so none is lost. Documents with equal
token sets count once until the end. Null and empty texts have no tokens and
link with nothing; a text of fewer than five words has one token, the whole
sequence. Repeated ids keep a row each and fall into one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.config import read_table
from squall.llm.components import connected_components
from squall.llm.storage import saved, small
from squall.llm.words import NOT_SPACE, chunks, content_hashes, mix, span_hashes, split

SHINGLE = 5
BANDS, ROWS = 8, 3  # minimum hashes that two documents must share to be grouped: any 3 of one of 8 bands
BLOCK_TOKENS = 4_000_000  # of one group in one task
BUCKET_BITS_TOKENS = 1 << 20  # tokens of the matrix in one task, about
PARTS = 512  # in which the counts per document are summed
_SEEDS = np.random.default_rng(5).integers(1, 1 << 62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk: its first row, each row's number of distinct tokens, and the sorted tokens row after row."""
    for row, _, data, offsets in chunks(texts):
        words = split(data, offsets, NOT_SPACE)
        hashes = span_hashes(data, words.starts, words.ends)
        sizes = np.diff(words.first)
        counts = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
        ends_of = np.cumsum(counts)
        starts = np.repeat(words.first[:-1] - ends_of + counts, counts) + np.arange(counts.sum())
        tokens = content_hashes(hashes, starts, np.minimum(starts + SHINGLE, np.repeat(words.first[1:], counts)))
        sets = [np.unique(tokens[end - n : end]) for end, n in zip(ends_of, counts, strict=True)]
        yield row, np.array([len(s) for s in sets]), np.concatenate(sets) if sets else tokens


def _in_matrix(tokens: np.ndarray) -> np.ndarray:
    """Half of all tokens, the same half everywhere, is enough for the first bound."""
    return (tokens & np.uint64(1)) == 0


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, n_matrix``, a 128-bit digest ``d1, d2`` of the token set, and its ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts, tokens in shingle_sets(batch.column(1)):
                n = len(counts)
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                digest = np.zeros((2, n), np.uint64)
                minima = np.zeros((BANDS * ROWS, n), np.uint64)
                half = np.zeros(n, np.int64)
                if len(full):
                    digest[:, full] = [np.add.reduceat(mix(tokens + np.uint64(i)), starts) for i in (1, 2)]
                    half[full] = np.add.reduceat(_in_matrix(tokens).astype(np.int64), starts)
                    for i, seed in enumerate(_SEEDS):
                        minima[i, full] = np.minimum.reduceat(tokens * seed, starts)
                bands = np.stack([mix(minima[b * ROWS : (b + 1) * ROWS] * _SEEDS[:ROWS, None]).sum(axis=0) + np.uint64(b) for b in range(BANDS)], axis=1)
                held = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(counts), pa.array(half), pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)), held],
                    ["doc_id", "n_shingles", "n_matrix", "d1", "d2", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, n_matrix long, d1 long, d2 long, bands array<long>")


SHARED = np.iinfo(np.int64).min  # stands for several holders of a token


def _matrix_rows(keys: np.ndarray, counts: np.ndarray, tokens: np.ndarray, bits: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """One chunk's part of the matrix by token range; tokens with several holders here are counted here."""
    owner = np.repeat(np.arange(len(keys)), counts)
    order = np.argsort(tokens)
    tokens, owner = tokens[order], owner[order]
    if not len(tokens):
        return
    starts = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
    holders = keys[owner]
    several = np.minimum.reduceat(holders, starts) != np.maximum.reduceat(holders, starts)
    inside = np.repeat(several, np.diff(np.append(starts, len(tokens))))
    done = np.bincount(owner[inside], minlength=len(keys))
    tokens, owner = tokens[starts], np.where(several, len(keys), owner[starts]).astype(np.uint32)
    part = (tokens >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(tokens), np.int64)
    low = ((tokens << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        present, place = np.unique(owner[a:b], return_inverse=True)
        names = np.append(keys, SHARED)[present]
        yield int(part[a]), low[a:b].tobytes(), place.astype(np.uint16 if len(present) < 65_536 else np.uint32).tobytes(), names.tobytes(), b"" if i else np.stack((keys, done)).tobytes()


def _count_shared(rows: pa.Table) -> pa.Table:
    """How many tokens of one range each holder shares with another, packed by ``part`` of the keys."""
    tokens, holders, done = [], [], []
    for low, place, names, counted in zip(*(rows.column(c).to_pylist() for c in ("tokens", "places", "names", "counted")), strict=True):
        tokens.append(np.frombuffer(low, np.uint32))
        holders.append(np.frombuffer(names, np.int64)[np.frombuffer(place, np.uint16 if len(place) == 2 * len(tokens[-1]) else np.uint32)])
        if counted:
            done.append(np.frombuffer(counted, np.int64).reshape(2, -1))
    token, holder = np.concatenate(tokens), np.concatenate(holders)
    order = np.argsort(token)
    token, holder = token[order], holder[order]
    starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
    several = (np.minimum.reduceat(holder, starts) != np.maximum.reduceat(holder, starts)) | (holder[starts] == SHARED)
    held = holder[np.repeat(several, np.diff(np.append(starts, len(token))))]
    keys, n = np.unique(held[held != SHARED], return_counts=True)
    more = np.concatenate(done, axis=1) if done else np.zeros((2, 0), np.int64)
    more = more[:, more[1] > 0]
    both = np.concatenate((np.stack((keys, n)), more), axis=1)
    part = (mix(both[0].view(np.uint64)) % np.uint64(PARTS)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    return pa.table({"part": parts, "counted": pa.array([b.tobytes() for b in np.split(both[:, order], starts[1:], axis=1)] if len(parts) else [], pa.binary())})


def _add_counts(rows: pa.Table) -> pa.Table:
    """``key, shared`` summed over all token ranges, for one part of the keys."""
    both = np.concatenate([np.frombuffer(b, np.int64).reshape(2, -1) for b in rows.column("counted").to_pylist()], axis=1)
    keys, at = np.unique(both[0], return_inverse=True)
    return pa.table({"key": keys, "shared": np.bincount(at, both[1]).astype(np.int64)})


def shared_tokens(parts: DataFrame) -> DataFrame:
    """``key, shared`` from rows of the matrix: how many of a key's tokens other keys hold as well; never too few."""
    counted = parts.groupBy("bucket").applyInArrow(_count_shared, "part int, counted binary")
    return counted.groupBy("part").applyInArrow(_add_counts, "key long, shared long")


MATRIX = "bucket int, tokens binary, places binary, names binary, counted binary"


def _batch(rows: list[tuple[int, bytes, bytes, bytes, bytes]]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["bucket", "tokens", "places", "names", "counted"])


def document_matrix(docs: DataFrame, bits: int) -> DataFrame:
    """Matrix of single documents, on the half of tokens that the first bound needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, counts, tokens in shingle_sets(batch.column(1)):
                use = _in_matrix(tokens)
                of = np.repeat(np.arange(len(counts)), counts)
                rows = list(_matrix_rows(ids[row : row + len(counts)], np.bincount(of[use], minlength=len(counts)), tokens[use], bits))
                if rows:
                    yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, MATRIX)


def group_matrix(sets: DataFrame, bits: int) -> DataFrame:
    """Matrix of groups (``unit, tokens``): the unions of their documents' tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                units, of = np.unique(part.column(0).to_numpy(), return_inverse=True)
                lists = part.column(1)
                sizes = np.diff(lists.offsets.to_numpy())
                tokens, of = lists.flatten().to_numpy().view(np.uint64), np.repeat(of, sizes)
                once = np.unique(tokens ^ mix(of.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
                once = once[np.argsort(of[once], kind="stable")]
                rows = list(_matrix_rows(units, np.bincount(of[once], minlength=len(units)), tokens[once], bits))
                if rows:
                    yield _batch(rows)

    return sets.select("unit", "tokens").mapInArrow(run, MATRIX)


def link_inside(sizes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Class of each of a group's documents by links among them; all pairs that could link are tested.

    One document at a time is compared with all that have no class yet, and
    the index shrinks as they find one, so a group of copies takes few rounds.
    """
    n = len(sizes)
    label, waiting = np.full(n, -1), []
    left = np.arange(n)
    _, number = np.unique(tokens, return_inverse=True)
    ends = np.cumsum(sizes)
    index = None
    for seed in range(n):
        if label[seed] >= 0:
            continue
        label[seed] = seed
        waiting.append(seed)
        while waiting:
            one = waiting.pop()
            if index is None or (label[left] < 0).sum() * 2 < len(left):
                left = left[label[left] < 0]
                if not len(left):
                    waiting.clear()
                    break
                rows = np.repeat(left, sizes[left])
                held = number[np.arange(len(rows)) - np.repeat(np.cumsum(sizes[left]) - sizes[left], sizes[left]) + np.repeat(ends[left] - sizes[left], sizes[left])]
                order = np.argsort(held, kind="stable")
                index = rows[order], np.searchsorted(held[order], np.arange(number.max() + 2))
            rows, bounds = index
            own = number[ends[one] - sizes[one] : ends[one]]
            low, count = bounds[own], bounds[own + 1] - bounds[own]
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            both = np.bincount(rows[at], minlength=n)
            found = np.flatnonzero((label < 0) & (both > 0) & (7 * both >= 3 * (sizes[one] + sizes)))
            label[found] = seed
            waiting.extend(found.tolist())
    return label


def _link_block(rows: pa.Table) -> pa.Table:
    rows = rows.combine_chunks().sort_by("rep")
    reps, lists = rows.column("rep").to_numpy(), rows.column("tokens").combine_chunks()
    label = link_inside(np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy())
    return pa.table({"rep": reps, "root": reps[label]})


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Tokens of the documents named in ``wanted`` (``rep``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts, tokens in shingle_sets(batch.column(1)):
                held = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(tokens.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(counts)), held], ["rep", "tokens"])

    some = docs.select(F.col("doc_id").alias("rep"), "text").join(small(wanted.select("rep")), "rep", "left_semi")
    return some.mapInArrow(run, "rep long, tokens array<long>")


def class_meetings(shorter: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``token, class, class2``: where a document of ``shorter`` may link with one of another class in ``prefixes``.

    Each class counts once per token, however many of its documents hold it.
    """
    span = [f(c).alias(f"{c}_{f.__name__}") for f, c in ((F.min, "n"), (F.max, "n"), (F.max, "reach"), (F.min, "unit"), (F.max, "unit"))]
    one, other = (side.groupBy("token", "class").agg(*span) for side in (shorter, prefixes))
    other = other.select("token", *[F.col(c).alias(f"{c}2") for c in other.columns[1:]])
    sizes = "n_min <= n_max2 and 3 * n_min2 <= reach_max and 3 * n_min <= reach_max2"
    apart = "class <> class2 and least(unit_min, unit_min2) < greatest(unit_max, unit_max2)"
    return one.join(other, "token").where(f"{sizes} and {apart}").select("token", "class", "class2")


def possible_pairs(prefixes: DataFrame) -> DataFrame:
    """``rep, rep2`` of different units and classes that share a token and may link.

    ``prefixes`` holds ``rep, unit, class, n, token, reach``: by the tokens from
    this one on, a document links with others of at most ``reach / 3`` tokens.
    """
    shorter = prefixes.where("reach >= 3 * n")  # of a pair's documents, the one with fewer tokens reaches its own size
    other = prefixes.select("token", *[F.col(c).alias(f"{c}2") for c in ("rep", "unit", "class", "n", "reach")])
    both = class_meetings(shorter, prefixes).join(shorter, ["token", "class"]).join(other, ["token", "class2"])
    could = both.where("unit <> unit2 and n <= n2 and 3 * n2 <= reach and 3 * n <= reach2")
    return could.select(F.least("rep", "rep2").alias("rep"), F.greatest("rep", "rep2").alias("rep2")).distinct()


def _rarest_first(sets: DataFrame) -> DataFrame:
    """Edges ``a, b`` between documents of different units and classes in ``sets`` (``rep, unit, class, n, tokens``)."""
    held = sets.select("rep", "unit", "class", "n", F.explode("tokens").alias("token"))
    same = Window.partitionBy("token")
    apart = (F.min("unit").over(same) < F.max("unit").over(same)) & (F.min("class").over(same) < F.max("class").over(same))
    ranked = held.withColumns({"holders": F.count("*").over(same), "apart": apart}).where("apart")
    order = F.array_sort(F.collect_list(F.struct("holders", "token")))
    lists = ranked.groupBy("rep", "unit", "class", "n").agg(order.alias("shared")).where("4 * size(shared) >= 3 * n")
    # the tokens that nothing apart holds come first in the order, so they use up part of what a link may miss
    reach = (7 * (F.size("shared") - F.col("i")) - 3 * F.col("n")).alias("reach")
    first = F.slice("shared.token", F.lit(1), F.size("shared") - F.ceil(F.col("n") * 3 / 4).cast("int") + 1)
    prefixes = lists.select("rep", "unit", "class", "n", "shared", F.posexplode(first).alias("i", "token")).select("rep", "unit", "class", "n", "token", reach)
    pairs = possible_pairs(saved(prefixes, "prefixes"))
    texts = sets.select("rep", "n", "tokens")
    tested = pairs.join(texts, "rep").join(texts.toDF("rep2", "n2", "tokens2"), "rep2")
    return tested.where(7 * F.size(F.array_intersect("tokens", "tokens2")) >= 3 * (F.col("n") + F.col("n2"))).select(F.col("rep").alias("a"), F.col("rep2").alias("b"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row; the class is named by its smallest id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = saved(describe_sets(docs), "token-sets")
    known = docs.where("doc_id is not null")
    total = sets.agg(F.sum("n_matrix")).first()[0] or 0
    shared = shared_tokens(document_matrix(known, max(0, int(total // BUCKET_BITS_TOKENS).bit_length())))
    held = sets.where("n_shingles > 0 and doc_id is not null").join(shared.withColumnRenamed("key", "doc_id"), "doc_id", "left")
    # a link needs 3/4 of all tokens, so at most 1/4 of them may be missing from the matrix's half
    maybe = held.where("n_matrix - coalesce(shared, 0) <= n_shingles - ceil(0.75 * n_shingles)")
    reps = saved(maybe.groupBy("d1", "d2").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.min_by("bands", "doc_id").alias("bands")), "representatives")

    keys = reps.select("rep", F.explode("bands").alias("band"))
    leaders = keys.groupBy("band").agg(F.min("rep").alias("leader"), F.max("rep").alias("last")).where("leader <> last")
    groups = connected_components(keys.join(leaders, "band").select(F.col("rep").alias("a"), F.col("leader").alias("b")))
    placed = reps.select("rep", "n").join(groups.select(F.col("node").alias("rep"), F.col("root").alias("grp")), "rep", "left").withColumn("grp", F.coalesce("grp", "rep"))
    weight = placed.groupBy("grp").agg(F.ceil(F.sum("n") / BLOCK_TOKENS).alias("blocks"), F.count("*").alias("members"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    unit = F.when(F.col("blocks") == 1, F.col("grp")).otherwise(F.xxhash64("grp", block))
    placed = saved(placed.join(weight, "grp").select("rep", "n", "members", unit.alias("unit")), "groups")
    tokens = saved(_sets_of(known, reps).join(placed, "rep"), "grouped-sets")
    inner = tokens.where("members > 1").select("rep", "unit", "tokens").groupBy("unit").applyInArrow(_link_block, "rep long, root long")
    links = saved(inner.where("rep <> root").select(F.col("rep").alias("a"), F.col("root").alias("b")), "inner-links")

    total = placed.agg(F.sum("n")).first()[0] or 0
    overlap = shared_tokens(group_matrix(tokens, max(0, int(total // BUCKET_BITS_TOKENS).bit_length())))
    opened = tokens.join(overlap.withColumnRenamed("key", "unit"), "unit").where("4 * shared >= 3 * n")
    opened = opened.join(links.toDF("rep", "class"), "rep", "left").withColumn("class", F.coalesce("class", "rep"))
    opened = saved(opened.select("rep", "unit", "class", "n", "tokens"), "open-groups")
    # one document of each class first: a family of copies spread over groups becomes one class, whose pairs need no test
    firsts = saved(_rarest_first(opened.where(F.col("rep") == F.col("class"))), "first-links")
    wider = connected_components(firsts).toDF("class", "wider")
    opened = opened.join(wider, "class", "left").withColumn("class", F.coalesce("wider", "class"))
    outer = _rarest_first(opened.select("rep", "unit", "class", "n", "tokens"))
    merged = connected_components(links.unionByName(firsts).unionByName(outer)).select(F.col("node").alias("rep"), "root")
    classes = saved(reps.join(merged, "rep", "left").select("d1", "d2", F.coalesce("root", "rep").alias("component_id")), "classes")
    return sets.join(classes, ["d1", "d2"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
