"""Summaries, coverage and quality reports over readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.masking import is_missing
from squall.schemas import MEASURES

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str] | None = None
) -> DataFrame:
    """Exact quantiles with linear interpolation, per group of ``keys``.

    For sorted values v0..v(n-1), quantile q sits at position (n-1)q between
    its two neighbours. The values are first counted per distinct value (a
    partial aggregation that collapses sensor readings of fixed resolution to
    a few thousand rows per group), and ranks come from a running sum over
    those counts, so no task ever holds all raw values of a group.
    """
    names = list(names or [f"q{int(q * 100)}" for q in qs])
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {"_end": F.sum("_c").over(running) - 1, "_n": F.sum("_c").over(whole)}
    ).withColumn("_start", F.col("_end") - F.col("_c") + 1)
    aggs = [F.first("_n").alias("_n")]
    for q, name in zip(qs, names):
        pos = (F.col("_n") - 1) * F.lit(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((F.col("_start") <= lo) & (lo <= F.col("_end")), F.col(value))).alias(f"{name}__lo"))
        aggs.append(F.max(F.when((F.col("_start") <= hi) & (hi <= F.col("_end")), F.col(value))).alias(f"{name}__hi"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for q, name in zip(qs, names):
        pos = (F.col("_n") - 1) * F.lit(q)
        frac = pos - F.floor(pos)
        lo_v, hi_v = F.col(f"{name}__lo"), F.col(f"{name}__hi")
        cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return picked.select(*cols)


def measure_summary(cleaned: DataFrame, measures: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure.

    Exact mode interpolates quartiles as described in :func:`exact_quantiles`.
    Approximate mode uses ``percentile_approx`` (a value present in the column
    whose rank is within count/accuracy of the exact one), in the same single
    aggregation pass as the moments.
    """
    measures = list(measures)
    long = cleaned.select(*measures).unpivot([], measures, "measure", "value")
    aggs = [
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if approx:
        aggs.append(F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"))
        stats = long.groupBy("measure").agg(*aggs)
        stats = stats.select(
            "measure", "count", "mean", "stddev", "min",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
        )
    else:
        stats = long.groupBy("measure").agg(*aggs)
        qs = exact_quantiles(long, ["measure"], "value", QUARTILES, ["p25", "p50", "p75"])
        stats = stats.join(qs, "measure", "left").select(
            "measure", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"
        )
    return stats.withColumn("count", F.col("count").cast("bigint"))


def stations_after_cleaning(readings: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per station of the raw readings: raw rows, clean rows and whether any survive."""
    raw = readings.groupBy("station_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    clean = cleaned.groupBy("station_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    return (
        raw.join(clean, "station_id", "left")
        .select(
            "station_id",
            F.col("raw_rows").cast("bigint"),
            F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        )
        .withColumn("survives", F.col("clean_rows") > 0)
    )


def station_missing_profile(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per station and measure: rows, missing after masking, and the missing share."""
    wide = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(is_missing(m)).alias(m) for m in measures]
    )
    long = wide.unpivot(["station_id", "rows"], list(measures), "measure", "missing")
    return long.select(
        "station_id",
        "measure",
        F.col("rows").cast("bigint"),
        F.col("missing").cast("bigint"),
        (F.col("missing") / F.col("rows")).alias("missing_fraction"),
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order, numbered from 1 (a top-k, not a sort)."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn("rank", F.row_number().over(w))


def station_completeness(valid: DataFrame) -> DataFrame:
    """Per station and calendar year of its span: span days, observed days, coverage.

    The span runs from the station's first to last reading date over all
    years; years inside it with no readings appear with 0 observed days.
    """
    days = valid.select("station_id", F.to_date("ts").alias("day")).distinct()
    spans = days.groupBy("station_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    years = spans.select(
        "station_id", "first_day", "last_day",
        F.explode(F.sequence(F.year("first_day"), F.year("last_day"))).alias("year"),
    )
    start = F.greatest(F.col("first_day"), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    end = F.least(F.col("last_day"), F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    years = years.select("station_id", "year", (F.datediff(end, start) + 1).cast("int").alias("span_days"))
    observed = days.groupBy("station_id", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("observed_days")
    )
    out = years.join(observed, ["station_id", "year"], "left").select(
        "station_id", "year", "span_days", F.coalesce("observed_days", F.lit(0)).alias("observed_days")
    )
    return out.withColumn("coverage", F.col("observed_days") / F.col("span_days"))


def approx_station_days(valid: DataFrame) -> DataFrame:
    """Distinct station-days and stations per year.

    One pass sets a bit for each day of a station's year; the bits are then
    counted and summed. Counts are exact at any size.
    """
    days = valid.groupBy(F.year("ts").alias("year"), "station_id").agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(F.dayofyear("ts")))).alias("days")
    )
    return days.groupBy("year").agg(F.sum("days").alias("station_days"), F.count(F.lit(1)).alias("stations")).select(
        F.col("year").cast("int"), F.col("station_days").cast("bigint"), F.col("stations").cast("bigint")
    )


def approx_daily_quantiles(cleaned: DataFrame, value: str = "wspd", accuracy: int = 10000) -> DataFrame:
    """Per station and day: readings, approximate median and 90th percentile, exact min and max."""
    return cleaned.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(value, [0.5, 0.9], accuracy).alias("_q"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
    ).select(
        "station_id", "day", "readings",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        f"min_{value}", f"max_{value}",
    )
