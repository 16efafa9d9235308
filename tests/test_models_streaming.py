"""Models learn a planted signal and round-trip; streams equal batch and survive restarts."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest

from squall.config import read_table
from squall.operators import snapshots
from squall.schemas import FEATURES
from squall.sources.snapshots import parse_snapshots
from squall.streaming import first_seen, publish
from squall.streaming.sources import read_batches, write_batch


def _planted(spark, n=400):
    # label 'yes' when wind plus a small id term is high; 0.0 values exercise the missing rule
    rows = []
    for i in range(n):
        wspd = float((i * 7) % 25)
        rows.append((i, float((i * 37) % 360), wspd, wspd * 1.4 + (i % 3), 1000.0 + (i % 30), 10.0 + (i % 7),
                     "yes" if wspd + i % 5 > 14 else "no"))
    return spark.createDataFrame(rows, "obs_id long, wdir double, wspd double, gst double, pres double, atmp double, label string")


def _grown(rng, depth, node=0):
    """A made-up full tree of the given depth over wind speed and pressure."""
    if depth == 0:
        return {str(node): {"leaf": float(rng.normal())}}
    feature = int(rng.choice([1, 3]))
    split = {"feature": feature, "threshold": float(rng.uniform(0, 30) if feature == 1 else rng.uniform(980, 1030)),
             "missing_left": bool(rng.integers(2))}
    return {str(node): split, **_grown(rng, depth - 1, 2 * node + 1), **_grown(rng, depth - 1, 2 * node + 2)}


def _leaf_by_hand(tree, row, node=0):
    spec = tree[str(node)]
    if "leaf" in spec:
        return spec["leaf"]
    v = row[FEATURES[spec["feature"]]]
    left = spec["missing_left"] if v is None or v == 0.0 else v < spec["threshold"]
    return _leaf_by_hand(tree, row, 2 * node + (1 if left else 2))


def _run(q):
    for one in q if isinstance(q, list) else [q]:
        one.awaitTermination()


def test_publisher_stream_equals_batch_and_restarts_cleanly(spark, sf0001):
    run = tempfile.mkdtemp(prefix="squall-publish-")
    stations = read_table(spark, sf0001, "stations")
    src = os.path.join(sf0001, "snapshot_lines.parquet")
    out, cp = os.path.join(run, "out"), os.path.join(run, "cp")
    _run(publish.start_publisher(spark, src, stations, out, cp, available_now=True))
    first = publish.published(spark, out).select("snapshot_id", "line_no", "station_id", "value")
    batch = publish.publish_frame(read_table(spark, sf0001, "snapshot_lines"), stations).select(
        "snapshot_id", "line_no", "station_id", "value"
    )
    assert sorted(first.collect()) == sorted(batch.collect())
    _run(publish.start_publisher(spark, src, stations, out, cp, available_now=True))
    assert publish.published(spark, out).count() == first.count()


def test_first_seen_stream_equals_batch_and_restarts_cleanly(spark, sf0001):
    run = tempfile.mkdtemp(prefix="squall-first-seen-")
    stations = read_table(spark, sf0001, "stations")
    src = os.path.join(sf0001, "snapshot_lines.parquet")
    table, cp = os.path.join(run, "table"), os.path.join(run, "cp")
    _run(first_seen.start_first_seen(spark, src, stations, table, cp, available_now=True))
    streamed = first_seen.latest_table(spark, table)
    parsed, _ = parse_snapshots(read_table(spark, sf0001, "snapshot_lines"))
    batch = snapshots.first_seen_readings(snapshots.kept_rows(parsed, stations))
    assert sorted(streamed.collect()) == sorted(batch.select(streamed.columns).collect())
    _run(first_seen.start_first_seen(spark, src, stations, table, cp, available_now=True))
    assert first_seen.latest_table(spark, table).count() == streamed.count()


def test_replayed_committed_batch_is_not_rewritten(spark):
    folder = tempfile.mkdtemp(prefix="squall-batches-")
    write_batch(spark.createDataFrame([(1,)], "x int"), folder, 0)
    write_batch(spark.createDataFrame([(2,), (3,)], "x int"), folder, 0)
    write_batch(spark.createDataFrame([(4,)], "x int"), folder, 1)
    assert sorted(r["x"] for r in read_batches(spark, folder, "x int").collect()) == [1, 4]


def test_first_seen_with_a_wide_state_horizon_matches_exact(spark, sf0001):
    stations = read_table(spark, sf0001, "stations")
    src = os.path.join(sf0001, "snapshot_lines.parquet")
    tables = []
    for horizon in (None, "3650 days"):
        run = tempfile.mkdtemp(prefix="squall-first-seen-")
        table = os.path.join(run, "table")
        _run(first_seen.start_first_seen(spark, src, stations, table, os.path.join(run, "cp"),
                                         available_now=True, state_horizon=horizon))
        tables.append(first_seen.latest_table(spark, table))
    assert sorted(tables[0].collect()) == sorted(tables[1].select(tables[0].columns).collect())
