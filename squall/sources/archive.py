"""Raw station archive text: typed readings, file validation and availability.

Archive files arrive as one row per line (``file_name``, ``line_no``,
``line``). A ``#YY`` names line fixes the layout of the lines after it, up to
the next names line. Layouts are found from the header lines alone (a few per
file) and attached to data lines by a range join on the file, broadcast when
the header table is small, so no task ever has to hold a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.config import run_dir
from squall.functions.text import INTEGER_PATTERN, NUMBER_PATTERN, split_fields, trim_line
from squall.functions.timeparts import reading_ts
from squall.operators.joins import broadcast_if_small
from squall.schemas import (
    ARCHIVE_MEASURES,
    ARCHIVE_REALTIME_FIELDS,
    ARCHIVE_REALTIME_HEADER,
    ARCHIVE_STANDARD_FIELDS,
    ARCHIVE_STANDARD_HEADER,
)

STANDARD = "standard"
REALTIME = "realtime"
UNKNOWN = "unknown"

ACCEPTED_COLUMNS = (
    "file_name", "line_no", "station_id", "ts", "yr", "mo", "dy", "hr", "mi", *ARCHIVE_MEASURES,
)


class ArchiveLayoutError(ValueError):
    """A names line matches neither archive layout."""


def station_of_file(file_name) -> F.Column:
    """Station id of an archive file: base name without '.txt', trimmed and lower-cased."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.regexp_extract(c, r"([^/]*)$", 1)
    return F.lower(F.trim(F.regexp_replace(base, r"(?i)\.txt$", "")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the trimmed text, its fields and a line kind: blank, header or data."""
    t = trim_line("line")
    out = lines.withColumn("text", t)
    kind = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.col("text").startswith("#"), F.lit("header"))
        .otherwise(F.lit("data"))
    )
    return out.withColumn("kind", kind).withColumn("fields", split_fields(F.col("text")))


def _layout_of(fields: F.Column) -> F.Column:
    n = F.size(fields)
    return (
        F.when(n == len(ARCHIVE_STANDARD_FIELDS), F.lit(STANDARD))
        .when((n == len(ARCHIVE_REALTIME_FIELDS)) & (F.upper(F.get(fields, 17)) == "PTDY"), F.lit(REALTIME))
        .otherwise(F.lit(UNKNOWN))
    )


def _names_match(fields: F.Column) -> F.Column:
    """Whether a names line holds exactly a layout's names, in order; values would land in wrong columns otherwise."""
    names = F.upper(F.array_join(fields, " "))
    return names.isin([" ".join(h).upper() for h in (ARCHIVE_STANDARD_HEADER, ARCHIVE_REALTIME_HEADER)])


def names_lines(classified: DataFrame) -> DataFrame:
    """The '#YY' names lines with their layout, whether every name is right, and the line where the next one starts."""
    heads = classified.where(F.col("kind") == "header").where(F.col("text").rlike(r"^#YY(\s|$)"))
    heads = heads.select("file_name", F.col("line_no").alias("start"), _layout_of(F.col("fields")).alias("layout"), _names_match(F.col("fields")).alias("named"))
    nxt = Window.partitionBy("file_name").orderBy("start")
    return heads.withColumn("next_start", F.lead("start").over(nxt))


def _data_with_layout(classified: DataFrame, heads: DataFrame, only_data: bool = True) -> DataFrame:
    data = classified.where(F.col("kind") == "data") if only_data else classified
    h = broadcast_if_small(heads).alias("h")
    d = data.alias("d")
    cond = (
        (F.col("d.file_name") == F.col("h.file_name"))
        & (F.col("d.line_no") > F.col("h.start"))
        & (F.col("h.next_start").isNull() | (F.col("d.line_no") < F.col("h.next_start")))
    )
    return d.join(h, cond, "left").select("d.*", F.col("h.layout").alias("layout"))


def _parse(data: DataFrame) -> DataFrame:
    f = F.col("fields")
    n = F.size(f)
    expected = F.when(F.col("layout") == STANDARD, len(ARCHIVE_STANDARD_FIELDS)).when(
        F.col("layout") == REALTIME, len(ARCHIVE_REALTIME_FIELDS)
    )
    time_tokens = [F.get(f, i) for i in range(5)]
    times_ok = F.lit(True)
    for tok in time_tokens:
        times_ok = times_ok & tok.rlike(INTEGER_PATTERN)
    parts = [F.when(tok.rlike(INTEGER_PATTERN), tok.try_cast("int")) for tok in time_tokens]
    ts = reading_ts(*parts)

    def token(name: str) -> F.Column:
        std = ARCHIVE_STANDARD_FIELDS.index(name) if name in ARCHIVE_STANDARD_FIELDS else None
        rt = ARCHIVE_REALTIME_FIELDS.index(name)
        rt_tok = F.get(f, rt)
        return F.when(F.col("layout") == REALTIME, rt_tok).otherwise(F.get(f, std) if std is not None else F.lit(None))

    measure_tokens = {m: token(m) for m in ARCHIVE_MEASURES}
    measures_ok = F.lit(True)
    for m, tok in measure_tokens.items():
        if m == "ptdy":
            tok_ok = (F.col("layout") != REALTIME) | tok.rlike(NUMBER_PATTERN) | (tok == "MM")
        else:
            tok_ok = tok.rlike(NUMBER_PATTERN) | (tok == "MM")
        measures_ok = measures_ok & tok_ok
    reason = (
        F.when(F.col("layout").isNull(), F.lit("no_header"))
        .when(F.col("layout") == UNKNOWN, F.lit("unknown_layout"))
        .when(n != expected, F.lit("field_count"))
        .when(~times_ok, F.lit("time_not_integer"))
        .when(ts.isNull(), F.lit("invalid_time"))
        .when(~F.coalesce(measures_ok, F.lit(False)), F.lit("bad_measure"))
    )
    values = {m: F.when(tok != "MM", tok.try_cast("double")) for m, tok in measure_tokens.items()}
    values["ptdy"] = F.when(F.col("layout") == REALTIME, values["ptdy"])
    return data.select(
        "file_name",
        "line_no",
        "line",
        "text",
        "kind",
        station_of_file("file_name").alias("station_id"),
        ts.alias("ts"),
        *[p.alias(name) for p, name in zip(parts, ("yr", "mo", "dy", "hr", "mi"))],
        *[values[m].alias(m) for m in ARCHIVE_MEASURES],
        reason.alias("reason"),
    )


def _stored_heads(classified: DataFrame) -> DataFrame:
    """The names lines, found once and written, so that later steps of a parse do not read the text again for them."""
    path = run_dir(classified.sparkSession, "archive-names-lines")
    names_lines(classified).write.parquet(path)
    return classified.sparkSession.read.parquet(path)


def _require_known_layouts(heads: DataFrame) -> None:
    bad = heads.where(~F.col("named")).select("file_name").distinct()
    total = bad.count()
    if total:
        names = ", ".join(r["file_name"] for r in bad.orderBy("file_name").limit(20).collect())
        raise ArchiveLayoutError(f"names line matches neither archive layout in {total} files, such as: {names}")


def parse_archive(lines: DataFrame, strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parse archive lines into (accepted readings, rejected lines with a reason).

    Blank lines and '#' lines are skipped. A data line is rejected when no
    names line precedes it, its field count differs from the layout, a time
    part is not an integer, the parts form no valid date-time, or a measure
    is neither a number nor 'MM'. 'MM' becomes null; numbers are kept as
    written, sentinels included. With ``strict``, a names line that matches
    neither layout raises :class:`ArchiveLayoutError`.
    """
    classified = classify_lines(lines)
    heads = _stored_heads(classified)
    if strict:
        _require_known_layouts(heads)
    parsed = _parse(_data_with_layout(classified, heads))
    accepted = parsed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return accepted, rejected


def parsed_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Every data line with its typed fields and ``reason`` (null when accepted), in one frame.

    Lets a job write accepted readings and quarantined lines from a single
    parse, e.g. as two partitions of one table.
    """
    classified = classify_lines(lines)
    heads = _stored_heads(classified)
    if strict:
        _require_known_layouts(heads)
    return _parse(_data_with_layout(classified, heads)).select(*ACCEPTED_COLUMNS, "line", "reason")


def validate_files(lines: DataFrame) -> DataFrame:
    """Per file: layout of its first names line and counts of each kind of line.

    header + blank + data + rejected lines equal the file's line count;
    repeated lines are accepted lines whose trimmed text already occurred.
    One aggregation over all lines (after the layout range join) gives every
    count; the layouts come from the small header table.
    """
    classified = classify_lines(lines)
    heads = _stored_heads(classified)
    parsed = _parse(_data_with_layout(classified, heads, only_data=False))
    accepted = (F.col("kind") == "data") & F.col("reason").isNull()
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(accepted).alias("data_lines"),
        F.count_if((F.col("kind") == "data") & ~accepted).alias("rejected_lines"),
        F.count_distinct(F.when(accepted, F.col("text"))).alias("distinct_data"),
    )
    first_layout = heads.groupBy("file_name").agg(F.min_by("layout", "start").alias("layout"))
    out = per_file.join(broadcast_if_small(first_layout), "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce("layout", F.lit(UNKNOWN)).alias("layout"),
        F.col("lines").cast("bigint"),
        F.col("header_lines").cast("bigint"),
        F.col("blank_lines").cast("bigint"),
        F.col("data_lines").cast("bigint"),
        F.col("rejected_lines").cast("bigint"),
        (F.col("data_lines") - F.col("distinct_data")).cast("bigint").alias("repeated_lines"),
    )


def load_report(stations: DataFrame, lines: DataFrame, flag: str = "explore") -> DataFrame:
    """For each listed station: archive files found, data lines held, availability.

    Data lines are the non-blank lines that do not start with '#'; repeats count.
    """
    classified = classify_lines(lines)
    per_file = classified.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "data").alias("data_lines")
    ).withColumn("key", station_of_file("file_name"))
    per_station = per_file.groupBy("key").agg(
        F.count_distinct("file_name").alias("files"), F.sum("data_lines").alias("data_lines")
    )
    listed = stations.where(F.col(flag)).select("station_id", F.lower(F.trim("station_id")).alias("key"))
    out = listed.join(per_station, "key", "left")
    return out.select(
        "station_id",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
    ).withColumn("available", F.col("files") > 0)
