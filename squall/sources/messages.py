"""Feature messages on the wire: JSON encode for publishing, tolerant decode for scoring.

A message value is a UTF-8 JSON object with the numbers WDIR, WSPD, GST,
PRES and ATMP (upper-case names); keyed messages also carry STN and TS.
Decoding never fails a job: each message comes out with a ``reason`` that is
null when it can be scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.schemas import FEATURE_WIRE_NAMES, FEATURES

MALFORMED = "malformed"
MISSING_FEATURE = "missing_feature"

# Typed view: numbers become doubles; text, booleans and objects become null.
_TYPED = T.StructType(
    [T.StructField(FEATURE_WIRE_NAMES[f], T.DoubleType()) for f in FEATURES]
    + [T.StructField("STN", T.StringType()), T.StructField("TS", T.StringType())]
)
_TS_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def encode_features(df: DataFrame, features=FEATURES) -> Column:
    """JSON object with exactly WDIR, WSPD, GST, PRES, ATMP in that order, nulls explicit.

    Doubles are written in their shortest round-trip form, so 1013.2 decodes
    to exactly 1013.2.
    """
    return F.to_json(
        F.struct(*[F.col(f).cast("double").alias(FEATURE_WIRE_NAMES[f]) for f in features]),
        {"ignoreNullFields": "false"},
    )


def _iso_ts(text: Column) -> Column:
    parts = [F.regexp_extract(text, _TS_PATTERN, i).try_cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(*parts[:5], parts[5])
    return F.when(text.rlike(_TS_PATTERN), ts)


_STRICT = {"allowSingleQuotes": "false"}
# The value as a member of an object around it; text that closes that object early breaks the list around the value.
_MEMBER = "v map<string,string>, _corrupt string"


def _is_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    Text after the object can only look right in one of two places: as further
    members of an enclosing object, or as further items of an enclosing list.
    """
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _MEMBER, {**_STRICT, "columnNameOfCorruptRecord": "_corrupt"})
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<STN:string>>", _STRICT)
    alone = (F.size(items) == 1) & F.get(items, F.lit(0)).isNotNull()
    return F.is_valid_utf8(text) & F.coalesce(member["v"].isNotNull() & member["_corrupt"].isNull() & alone, F.lit(False))


def _text_field(text: Column, name: str, value: Column) -> Column:
    """``value``, which was read from the field as text, if the field is a JSON string.

    Other kinds also read as text, so the field is read again as the kind that
    the value looks like. A bare NaN or Infinity reads as text in quotes.
    """

    def reads_as(kind: str) -> Column:
        return F.from_json(text, f"{name} {kind}", _STRICT)[name].isNotNull()

    other = (
        F.when(value.rlike(r"^\s*\{"), reads_as("map<string,string>"))
        .when(value.rlike(r"^\s*\["), reads_as("array<string>"))
        .when(value.isin("true", "false"), reads_as("boolean"))
        .when(value.rlike(r"^-?[0-9]"), reads_as("double"))
        .when(value.rlike(r'^"[+-]?(NaN|INF|Infinity)"$'), ~text.rlike(rf'"{name}"\s*:\s*"'))
        .otherwise(F.lit(False))
    )
    return F.when(~other, value)


def decode_messages(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Decode message values into features, station, reading time and a verdict.

    ``reason`` is 'malformed' when the value is not valid UTF-8 or not a JSON
    object, else 'missing_feature' when a feature is absent, null, not a JSON
    number (numbers inside strings do not count) or not finite, else null.
    Features are the JSON numbers as doubles, null where unusable.
    """
    text = F.col("value").cast("string")
    decoded = messages.select(
        *keep,
        text.alias("_text"),
        _is_object(text).alias("_object"),
    ).withColumn("_t", F.when(F.col("_object"), F.from_json("_text", _TYPED)))
    is_object, stn = F.col("_object"), _text_field(F.col("_text"), "STN", F.col("_t.STN"))
    values = {}
    all_ok = F.lit(True)
    for f in FEATURES:
        v = F.col(f"_t.{FEATURE_WIRE_NAMES[f]}")
        usable = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        values[f] = F.when(is_object & usable, v)
        all_ok = all_ok & usable
    reason = F.when(~is_object, F.lit(MALFORMED)).when(~all_ok, F.lit(MISSING_FEATURE))
    # a station column the caller keeps (e.g. carried beside the value) wins
    station_cols = [] if "station_id" in keep else [stn.alias("station_id")]
    return decoded.select(
        *keep,
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        *[values[f].alias(f) for f in FEATURES],
        *station_cols,
        F.when(is_object, _iso_ts(F.col("_t.TS"))).alias("reading_ts"),
    )
