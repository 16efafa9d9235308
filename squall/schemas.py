"""Column names and fixed layouts shared by the whole package."""

from __future__ import annotations

# The 13 measure columns of a station reading, in archive order.
MEASURES = (
    "wdir", "wspd", "gst", "wvht", "dpd", "apd", "mwd",
    "pres", "atmp", "wtmp", "dewp", "vis", "tide",
)

# The five model features, in the order the models expect them.
FEATURES = ("wdir", "wspd", "gst", "pres", "atmp")

# Upper-case names the features carry on the wire and in raw text.
FEATURE_WIRE_NAMES = {"wdir": "WDIR", "wspd": "WSPD", "gst": "GST", "pres": "PRES", "atmp": "ATMP"}

# Time-part columns of a reading: year, month, day, hour, minute.
TIME_PARTS = ("yr", "mo", "dy", "hr", "mi")

# Archive codes that mean "no value", applied to every measure.
SENTINELS = (99.0, 999.0)

# Share of rows that must hold a value for a measure column to survive cleaning.
MIN_PRESENT_SHARE = 0.6

# Wave-branch measures: a wave row has all four present.
WAVE_MEASURES = ("wvht", "dpd", "apd", "mwd")

# Archive text layouts, keyed by the field count of the '#YY' names line.
# Standard files have 18 fields; realtime files add PTDY before TIDE.
ARCHIVE_STANDARD_FIELDS = (
    "yr", "mo", "dy", "hr", "mi",
    "wdir", "wspd", "gst", "wvht", "dpd", "apd", "mwd",
    "pres", "atmp", "wtmp", "dewp", "vis", "tide",
)
ARCHIVE_REALTIME_FIELDS = (
    "yr", "mo", "dy", "hr", "mi",
    "wdir", "wspd", "gst", "wvht", "dpd", "apd", "mwd",
    "pres", "atmp", "wtmp", "dewp", "vis", "ptdy", "tide",
)
ARCHIVE_MEASURES = MEASURES[:-1] + ("ptdy", "tide")

# Header names of each archive layout as written on the '#YY' line.
ARCHIVE_STANDARD_HEADER = (
    "#YY", "MM", "DD", "hh", "mm", "WDIR", "WSPD", "GST", "WVHT", "DPD", "APD",
    "MWD", "PRES", "ATMP", "WTMP", "DEWP", "VIS", "TIDE",
)
ARCHIVE_REALTIME_HEADER = (
    "#YY", "MM", "DD", "hh", "mm", "WDIR", "WSPD", "GST", "WVHT", "DPD", "APD",
    "MWD", "PRES", "ATMP", "WTMP", "DEWP", "VIS", "PTDY", "TIDE",
)

# The 22 positional fields of a live snapshot line.
SNAPSHOT_FIELDS = (
    "STN", "LAT", "LON", "YYYY", "MM", "DD", "hh", "mm", "WDIR", "WSPD", "GST",
    "WVHT", "DPD", "APD", "MWD", "PRES", "PTDY", "ATMP", "WTMP", "DEWP", "VIS", "TIDE",
)

# Labels of the storm classifier; 'no' is index 0 and 'yes' index 1.
LABELS = ("no", "yes")
