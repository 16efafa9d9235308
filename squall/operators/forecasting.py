"""Storm forecasts: labels that look ahead, a split by time, and a replay of alerts.

Storms begin on whole hours and the horizon is a number of whole hours. A storm
lies within the horizon of a reading exactly when it begins in one of the
``horizon`` clock hours after the reading's own. So readings and storms only meet
through clock hours, never one by one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.timeparts import hour_start
from squall.operators.joins import broadcast_if_small

HORIZON_HOURS = 3
TRAIN_PERCENT = 80
THRESHOLD_PERCENTS = tuple(range(10, 100, 10))


def forecast_storms(reports_with_hour: DataFrame) -> DataFrame:
    """``event_id, begin_hour`` of the storms to forecast: once each, with a type other than 'no'."""
    typed = F.col("event_type").isNotNull() & (F.col("event_type") != "no")
    return reports_with_hour.where(typed & F.col("begin_hour").isNotNull()).select("event_id", "begin_hour").distinct()


def _hours_of(start: F.Column, first: int, last: int) -> F.Column:
    """An array of the hours from ``first`` to ``last`` hours after ``start``."""
    return F.transform(F.sequence(F.lit(first), F.lit(last)), lambda n: start + F.make_dt_interval(F.lit(0), n))


def label_upcoming_storms(clean: DataFrame, storms: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Readings with ``label``: 'yes' when a storm begins later than the reading, by at most ``horizon`` hours."""
    warned = storms.select(F.explode(_hours_of(F.col("begin_hour"), -horizon, -1)).alias("_hour")).distinct()
    marked = broadcast_if_small(warned.withColumn("_storm", F.lit(True)))
    joined = clean.withColumn("_hour", hour_start(F.col("ts"))).join(marked, "_hour", "left")
    return joined.withColumn("label", F.when(F.col("_storm"), "yes").otherwise("no")).drop("_hour", "_storm")


def time_cutoff(df: DataFrame, percent: int = TRAIN_PERCENT, ts: str = "ts") -> datetime.datetime | None:
    """The earliest time with at least ``percent`` percent of all rows at or before it; None without rows.

    Rows are counted per day to find the day, then per time within that day
    alone. Neither count grows with the number of stations.
    """

    def reached(counts: DataFrame, by: str, before: int, total: int) -> dict | None:
        upto = F.sum("n").over(Window.orderBy(by)) + F.lit(before)
        row = counts.withColumn("upto", upto).where(F.col("upto") * 100 >= F.lit(total * percent)).orderBy(by).first()
        return row and row.asDict()

    total = df.count()
    if not total:
        return None
    day = F.to_date(ts)
    on = reached(df.groupBy(day.alias("day")).agg(F.count("*").alias("n")), "day", 0, total)
    within = df.where(day == F.lit(on["day"])).groupBy(ts).agg(F.count("*").alias("n"))
    return reached(within, ts, on["upto"] - on["n"], total)[ts]


def backtest(scored: DataFrame | None, examples: DataFrame, storms: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """What alerts at each threshold would have announced, from one pass over the scored readings.

    ``examples`` are the readings of the period and ``storms`` its storms;
    ``scored`` are the examples with ``probability``, or None without a model.
    A storm is announced when the highest probability in the hours before it is
    above the threshold, so every threshold is read off the same number.
    """
    rows = examples.withColumn("probability", F.lit(None).cast("double")) if scored is None else scored
    best = rows.groupBy(hour_start(F.col("ts")).alias("_hour")).agg(F.max("probability").alias("_p"))
    ahead = best.select("_p", F.explode(_hours_of(F.col("_hour"), 1, horizon)).alias("begin_hour"))
    ahead = ahead.groupBy("begin_hour").agg(F.max("_p").alias("best"), F.lit(True).alias("seen"))
    met = storms.join(broadcast_if_small(ahead), "begin_hour", "left")

    def above(column: str, condition: F.Column, name: str) -> F.Column:
        counts = [F.count_if((F.col(column) > F.lit(t / 100)) & condition) for t in THRESHOLD_PERCENTS]
        return F.array(*counts).alias(name)

    always = F.lit(True)
    of_storms = met.agg(F.count("*").alias("storms"), F.count("seen").alias("observed"), above("best", always, "announced"))
    of_alerts = rows.agg(above("probability", always, "alerts"), above("probability", F.col("label") == "no", "false_alerts"))
    both = of_storms.join(F.broadcast(of_alerts), F.lit(True))  # one row each
    each = both.select("*", F.posexplode(F.array(*[F.lit(t) for t in THRESHOLD_PERCENTS])).alias("i", "threshold_percent"))
    known = F.lit(scored is not None)
    return each.select(
        "threshold_percent", "storms", "observed",
        *[F.when(known, F.get(c, F.col("i"))).alias(c) for c in ("announced", "alerts", "false_alerts")],
    )
