"""Cleaning of station readings: masks, missing profiles, pruning, completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.masking import is_missing, masked
from squall.functions.timeparts import reading_ts
from squall.schemas import FEATURES, MEASURES, MIN_PRESENT_SHARE, TIME_PARTS


class FeaturePrunedError(ValueError):
    """A model feature did not survive sparse-column pruning."""


def with_reading_ts(df: DataFrame, name: str = "ts") -> DataFrame:
    """Add the reading time built from the five time parts (null when invalid)."""
    return df.withColumn(name, reading_ts(*TIME_PARTS))


def mask_sentinels(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Replace null, NaN, 99 and 999 with NULL in every measure; other columns unchanged.

    One projection; Catalyst folds it into the scan's codegen stage.
    """
    present_cols = [m for m in measures if m in df.columns]
    return df.withColumns({m: masked(m) for m in present_cols})


def missing_profile(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per measure: rows, raw missing (null or NaN), masked missing (also 99/999), share.

    A single aggregation pass over the table, then an unpivot of one row.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        raw = F.col(m).isNull() | F.isnan(F.col(m))
        aggs.append(F.count_if(raw).alias(f"raw__{m}"))
        aggs.append(F.count_if(is_missing(m)).alias(f"masked__{m}"))
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"raw__{m}").alias("raw_missing"),
                    F.col(f"masked__{m}").alias("masked_missing"),
                )
                for m in measures
            ]
        )
    )
    return (
        wide.select("rows", stack.alias("p"))
        .select(
            "p.measure",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("p.raw_missing").cast("bigint").alias("raw_missing"),
            F.col("p.masked_missing").cast("bigint").alias("masked_missing"),
        )
        .withColumn(
            "missing_fraction",
            F.when(F.col("rows") > 0, F.col("masked_missing") / F.col("rows")),
        )
    )


def sparse_column_profile(
    df: DataFrame, measures: Sequence[str] = MEASURES, min_present: float = MIN_PRESENT_SHARE
) -> DataFrame:
    """Per measure: rows, present values after masking, and whether it is kept.

    A column is kept when present >= min_present x rows: the rule counts present
    values, so a column more than 40 percent missing is dropped.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(~is_missing(m)).alias(f"present__{m}") for m in measures]
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"present__{m}").alias("present")) for m in measures])
    )
    return (
        wide.select("rows", stack.alias("p"))
        .select(
            "p.measure",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("p.present").cast("bigint").alias("present"),
        )
        .withColumn("kept", F.col("present") >= F.lit(min_present) * F.col("rows"))
    )


def kept_measures(
    df: DataFrame, measures: Sequence[str] = MEASURES, min_present: float = MIN_PRESENT_SHARE
) -> list[str]:
    """Measures that survive pruning, in their column order.

    The decision needs one small aggregate (one row) on the driver; every
    following step stays a lazy plan.
    """
    row = sparse_column_profile(df, measures, min_present).where("kept").select("measure").collect()
    kept = {r["measure"] for r in row}
    return [m for m in measures if m in kept]


def require_features(kept: Sequence[str], features: Sequence[str] = FEATURES) -> None:
    """Raise when a model feature was pruned, naming it."""
    lost = [f for f in features if f not in kept]
    if lost:
        raise FeaturePrunedError(
            "feature column(s) pruned as too sparse: " + ", ".join(lost)
        )


def clean_readings(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    min_present: float = MIN_PRESENT_SHARE,
    kept: Sequence[str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Mask, prune sparse measures, then drop invalid times and incomplete rows.

    Returns the cleaned rows (masked measures, ``ts`` added, pruned measures
    removed) and the list of kept measures. A kept measure that a caller does
    not return still removes rows. Repeated and conflicting copies are kept.
    """
    if kept is None:
        kept = kept_measures(readings, measures, min_present)
    dropped = [m for m in measures if m not in kept]
    cond = F.lit(True)
    for m in kept:
        cond = cond & ~is_missing(m)
    out = with_reading_ts(readings).where(F.col("ts").isNotNull() & cond)
    out = mask_sentinels(out, kept).drop(*dropped)
    return out, list(kept)


def complete_readings(readings: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Cleaned readings with the model features: obs_id, station_id, ts, features.

    Fails with :class:`FeaturePrunedError` if pruning removes a feature.
    """
    cleaned, kept = clean_readings(readings)
    require_features(kept, features)
    return cleaned.select("obs_id", "station_id", "ts", *features)


def invalid_reading_times(readings: DataFrame) -> DataFrame:
    """Readings whose five time parts form no valid date-time, parts as stored."""
    return readings.where(reading_ts(*TIME_PARTS).isNull()).select(
        "obs_id", "station_id", *TIME_PARTS
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with a valid reading time, ``ts`` added."""
    return with_reading_ts(readings).where(F.col("ts").isNotNull())


def rename_measures(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename sensor columns, such as ``{"wspd": "wind speed"}``; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})
