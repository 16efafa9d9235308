"""Live snapshot text: 22 positional whitespace-separated fields per station line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.text import decimal_or_null, integer_or_null, split_fields, trim_line
from squall.functions.timeparts import reading_ts
from squall.schemas import SNAPSHOT_FIELDS

PARSED_COLUMNS = (
    "snapshot_id", "line_no", "fetched_at", "station_id", "reading_ts",
    "wdir", "wspd", "gst", "pres", "atmp", "wvht",
)

_POS = {name: i for i, name in enumerate(SNAPSHOT_FIELDS)}


def parse_snapshots(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse snapshot lines into (typed station rows, rejected lines with a reason).

    Blank lines and '#' comments are skipped. Lines with other than 22 fields
    are rejected. The station id is trimmed and upper-cased; 'MM' and any text
    that is not a plain decimal number become null; the reading time is null
    when the time parts form no valid date-time. Repeated lines stay repeated.
    """
    text = trim_line("line")
    body = lines.withColumn("_text", text).where((F.col("_text") != "") & ~F.col("_text").startswith("#"))
    body = body.withColumn("_f", split_fields(F.col("_text")))
    ok = F.size("_f") == len(SNAPSHOT_FIELDS)
    rejected = body.where(~ok).select(
        "snapshot_id", "line_no", "fetched_at", "line", F.lit("field_count").alias("reason")
    )
    rows = body.where(ok)

    def tok(name: str) -> F.Column:
        return F.get(F.col("_f"), _POS[name])

    parts = [integer_or_null(tok(n)) for n in ("YYYY", "MM", "DD", "hh", "mm")]
    parsed = rows.select(
        "snapshot_id",
        "line_no",
        "fetched_at",
        F.upper(F.trim(tok("STN"))).alias("station_id"),
        reading_ts(*parts).alias("reading_ts"),
        decimal_or_null(tok("WDIR")).alias("wdir"),
        decimal_or_null(tok("WSPD")).alias("wspd"),
        decimal_or_null(tok("GST")).alias("gst"),
        decimal_or_null(tok("PRES")).alias("pres"),
        decimal_or_null(tok("ATMP")).alias("atmp"),
        decimal_or_null(tok("WVHT")).alias("wvht"),
    )
    return parsed, rejected
