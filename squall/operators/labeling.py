"""Storm labels for readings: joins on the storm's begin hour and class statistics.

Storms carry no location, so a storm matches every reading taken at its
begin hour. The storm side is small next to readings; it is broadcast after a
size check, and readings never shuffle for a join they mostly do not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.timeparts import hour_start
from squall.operators.joins import broadcast_if_small
from squall.schemas import FEATURES, LABELS

KEEP, DROP, HOUR = "keep", "drop", "hour"


def storm_rows(reports_with_hour: DataFrame) -> DataFrame:
    """All report rows (repeats count) with a ``dup`` number telling identical exports apart."""
    w = Window.partitionBy("event_id").orderBy("begin_hour", "event_type")
    return reports_with_hour.select(
        "event_id", "begin_hour", "event_type"
    ).withColumn("dup", F.row_number().over(w))


def _typed(event_type: F.Column) -> F.Column:
    """True for a storm row that makes a reading 'yes': a type other than exactly 'no'."""
    return event_type.isNotNull() & (event_type != F.lit("no"))


def label_of(typed_as: F.Column) -> F.Column:
    return F.when(typed_as == F.lit("no"), F.lit("no")).otherwise(F.lit("yes"))


def labelled_examples(clean: DataFrame, storms: DataFrame) -> DataFrame:
    """Training examples as built by stacking both outer joins of readings and storms.

    For each reading and each storm row beginning exactly at its time: a
    copy-1 row typed with the storm's type when it has one, and always a
    copy-2 row typed with the type or 'no'. A reading with no storm gives one
    copy-2 row typed 'no'. Storms matching no reading give nothing. Written as
    one left join and an explode, which equals the union of the two joins.
    Row keys (obs_id, event_id, dup, copy) are unique.
    """
    s = storms.where(F.col("begin_hour").isNotNull()).select(
        F.col("begin_hour").alias("_bh"), "event_id", "dup", F.col("event_type").alias("_type")
    )
    j = clean.join(broadcast_if_small(s), clean["ts"] == F.col("_bh"), "left")
    copies = F.when(F.col("event_id").isNotNull() & F.col("_type").isNotNull(), F.array(F.lit(1), F.lit(2))).otherwise(
        F.array(F.lit(2))
    )
    out = j.withColumn("copy", F.explode(copies))
    typed_as = F.when(F.col("copy") == 1, F.col("_type")).otherwise(F.coalesce(F.col("_type"), F.lit("no")))
    return out.select(
        "obs_id", "event_id", F.col("copy").cast("int"), *FEATURES,
        label_of(typed_as).alias("label"), "station_id", "ts", F.coalesce("dup", F.lit(0)).alias("dup"),
    )


def _storm_hours(storms: DataFrame) -> DataFrame:
    """Storm rows grouped by begin hour: row count and whether any is typed."""
    return (
        storms.where(F.col("begin_hour").isNotNull())
        .groupBy("begin_hour")
        .agg(F.count(F.lit(1)).alias("storms"), F.max(_typed(F.col("event_type"))).alias("typed"))
    )


def labelled_readings(clean: DataFrame, storms: DataFrame, match: str = "exact") -> DataFrame:
    """One row per cleaned reading, labelled 'yes' when a typed storm begins at its time.

    ``match="exact"`` compares the reading time itself (so only minute-0
    readings can match); ``match="hour"`` truncates it to the clock hour.
    """
    hours = broadcast_if_small(_storm_hours(storms))
    key = F.col("ts") if match == "exact" else hour_start(F.col("ts"))
    j = clean.withColumn("_k", key).join(hours, F.col("_k") == F.col("begin_hour"), "left")
    return j.select(
        "obs_id", "station_id", "ts", *FEATURES,
        F.coalesce("storms", F.lit(0)).cast("bigint").alias("storms"),
        F.when(F.coalesce("typed", F.lit(False)), F.lit("yes")).otherwise(F.lit("no")).alias("label"),
    )


def readings_with_storms(clean: DataFrame, storms: DataFrame) -> DataFrame:
    """Every cleaned reading with each storm row beginning at its time; 'no' when none."""
    s = storms.where(F.col("begin_hour").isNotNull()).select(
        F.col("begin_hour").alias("_bh"), "event_id", F.col("event_type").alias("_type")
    )
    j = clean.join(broadcast_if_small(s), clean["ts"] == F.col("_bh"), "left")
    return j.select(
        "obs_id", "station_id", "ts", "event_id", F.coalesce("_type", F.lit("no")).alias("event_type")
    )


def storm_hour_readings(clean: DataFrame, storms: DataFrame) -> DataFrame:
    """Every storm row with the cleaned readings taken exactly at its begin hour.

    Readings are first cut down to storm hours by a semi join against the
    (small, broadcast) set of begin hours, so the outer join that keeps
    unmatched storms only shuffles matching readings.
    """
    hours = storms.where(F.col("begin_hour").isNotNull()).select(F.col("begin_hour").alias("ts")).distinct()
    near = clean.join(broadcast_if_small(hours), "ts", "left_semi")
    s = storms.select("event_id", "begin_hour", "event_type")
    j = s.join(near, s["begin_hour"] == near["ts"], "left")
    return j.select("event_id", "begin_hour", "event_type", "obs_id", "station_id", *FEATURES)


def class_counts(df: DataFrame, label: str = "label", classes=LABELS) -> DataFrame:
    """Rows per class, 0 for an absent class; one row per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    grid = df.sparkSession.createDataFrame([(c,) for c in classes], f"{label} string")
    return grid.join(F.broadcast(counts), label, "left").select(
        label, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def minority_class(df: DataFrame, label: str = "label") -> DataFrame:
    """The class with fewer rows (an absent class counts 0); 'no' on a tie."""
    counts = class_counts(df, label)
    return counts.orderBy(F.col("rows").asc(), F.col(label).asc()).limit(1)


def storm_match_coverage(clean: DataFrame, reports_with_hour: DataFrame) -> DataFrame:
    """Per year of begin hour: events, and how many find a reading at the exact time or within the hour."""
    events = (
        reports_with_hour.where(F.col("begin_hour").isNotNull())
        .select("event_id", "begin_hour")
        .dropDuplicates(["event_id"])
    )
    # the few storm hours are broadcast against readings, never the reverse
    storm_hours = broadcast_if_small(events.select(F.col("begin_hour").alias("_h")).distinct())
    exact_hours = (
        clean.select(F.col("ts").alias("_h")).join(storm_hours, "_h", "left_semi").distinct()
        .withColumn("exact", F.lit(True))
    )
    within_hours = (
        clean.select(hour_start(F.col("ts")).alias("_h")).join(storm_hours, "_h", "left_semi").distinct()
        .withColumn("within", F.lit(True))
    )
    flagged = (
        events.withColumn("_h", F.col("begin_hour"))
        .join(exact_hours, "_h", "left")
        .join(within_hours, "_h", "left")
    )
    return flagged.groupBy(F.year("begin_hour").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce("exact", F.lit(False))).alias("matched_exact"),
        F.count_if(F.coalesce("within", F.lit(False))).alias("matched_hour"),
    )


def condition_means(labelled: DataFrame) -> DataFrame:
    """Per label: rows, distinct stations and the mean of each feature."""
    return labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_id").alias("stations"),
        *[F.avg(f).alias(f"mean_{f}") for f in FEATURES],
    )


def storm_type_counts(reports_with_hour: DataFrame) -> DataFrame:
    """Storm events and report rows per year and normalised event type."""
    return reports_with_hour.groupBy(
        F.year("begin_hour").cast("int").alias("year"), F.lower(F.trim("event_type")).alias("event_type")
    ).agg(F.count_distinct("event_id").alias("events"), F.count(F.lit(1)).alias("report_rows"))


def anomaly_storm_days(anomalies: DataFrame, reports_with_hour: DataFrame) -> DataFrame:
    """Anomaly days with the number of distinct storm events that began that day."""
    per_day = (
        reports_with_hour.where(F.col("begin_hour").isNotNull())
        .groupBy(F.to_date("begin_hour").alias("day"))
        .agg(F.count_distinct("event_id").alias("storms"))
    )
    hits = anomalies.where("anomaly")
    return hits.join(broadcast_if_small(per_day), "day", "left").select(
        "station_id",
        "day",
        "value",
        (F.col("value") > F.col("upper")).alias("above"),
        F.coalesce("storms", F.lit(0)).cast("bigint").alias("storms"),
    )


def storm_lead_profile(clean: DataFrame, reports_with_hour: DataFrame, hours_before: int = 6) -> DataFrame:
    """Mean conditions in each clock hour before a storm begins, over all storms and stations.

    Readings are first summed per clock hour and storms counted per begin
    hour, so the join meets one row per hour on either side however many
    readings or storms an hour holds. A reading still weighs once per storm
    whose window holds it. ``hours_before`` is 0 for the begin hour itself.
    """
    begins = (
        reports_with_hour.where(F.col("begin_hour").isNotNull())
        .dropDuplicates(["event_id"])
        .groupBy("begin_hour").agg(F.count(F.lit(1)).alias("_storms"), F.count("event_id").alias("_events"))
    )
    windows = begins.select(
        "_storms", "_events", "begin_hour", F.explode(F.sequence(F.lit(0), F.lit(hours_before))).alias("hours_before")
    ).withColumn("_hour", F.col("begin_hour") - F.make_dt_interval(F.lit(0), F.col("hours_before")))
    measures = ("wspd", "gst", "pres")
    hourly = clean.groupBy(hour_start(F.col("ts")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[agg(m).alias(f"_{name}_{m}") for m in measures for name, agg in (("sum", F.sum), ("n", F.count))],
    )

    def weighted(name: str) -> F.Column:
        return F.sum(F.col(name) * F.col("_storms"))

    return hourly.join(broadcast_if_small(windows), "_hour").groupBy(
        F.col("hours_before").cast("int").alias("hours_before")
    ).agg(
        F.sum("_events").alias("storms"),
        weighted("_rows").alias("readings"),
        *[F.try_divide(weighted(f"_sum_{m}"), weighted(f"_n_{m}")).alias(f"mean_{m}") for m in measures],
    )
