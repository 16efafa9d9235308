"""Licence notices in texts, found by ordered signature rules.

A rule is a regular expression over normalised words with a label and a
priority. A text is searched only with the rules whose keyword it holds; the
keyword is part of everything that the rule can match.
Detections that lie inside a detection of higher priority, or of equal
priority and greater length, are dropped. Base phrases are reported apart and
their labels always stay.

Words are runs of digits, letters and non-ASCII characters after A-Z became
lower case; everything else separates them. Null and empty texts have no
words. Every input row gives one output row; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from squall.config import read_table
from squall.llm.words import ALNUM, LOWER, chunks, split

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# family label, how notices name it, versions that notices give
FAMILIES = (
    ("mit", "mit|expat", ()),
    ("apache", "apache(?: software)?", ("1", "1 1", "2", "2 0")),
    ("gpl", "(?:gnu )?(?:general public|gpl)", ("1", "2", "2 0", "3", "3 0")),
    ("lgpl", "(?:gnu )?(?:lesser general public|library general public|lgpl)", ("2", "2 1", "3", "3 0")),
    ("agpl", "(?:gnu )?(?:affero general public|agpl)", ("1", "3", "3 0")),
    ("mpl", "mozilla public|mpl", ("1", "1 1", "2", "2 0")),
    ("epl", "eclipse public|epl", ("1", "1 0", "2", "2 0")),
    ("cddl", "common development and distribution|cddl", ("1", "1 0", "1 1")),
    ("bsd", "(?:[234] clause )?bsd(?: [234] clause)?", ()),
    ("isc", "isc", ()),
    ("zlib", "zlib(?: libpng)?", ()),
    ("artistic", "artistic", ("1", "1 0", "2", "2 0")),
    ("boost", "boost software", ("1", "1 0")),
    ("unlicense", "unlicense", ()),
    ("wtfpl", "wtfpl|do what the fuck you want to public", ("1", "2")),
    ("ofl", "(?:sil )?open font|ofl", ("1", "1 0", "1 1")),
    ("odbl", "open database|odbl", ("1", "1 0")),
    ("eupl", "european union public|eupl", ("1", "1 1", "1 2")),
    ("cecill", "cecill", ("1", "2", "2 1")),
    ("python", "python software foundation|psf", ("2",)),
    ("cc0", "cc0|creative commons zero", ("1", "1 0")),
)
# how a notice puts a family's name, from the surest wording to the weakest, with its priority and keyword
WORDINGS = (
    (40, "under", "(?:released|licensed|distributed|available|provided) under (?:the )?(?:terms of (?:the )?)?(?:gnu )?(?:{name})(?: licen[cs]e)?"),
    (30, "subject to", "subject to (?:the )?(?:terms of (?:the )?)?(?:{name})(?: licen[cs]e)?"),
    (30, "governed by", "governed by (?:the )?(?:terms of (?:the )?)?(?:{name})(?: licen[cs]e)?"),
    (30, "covered by", "covered by (?:the )?(?:terms of (?:the )?)?(?:{name})(?: licen[cs]e)?"),
    (20, "licen", "(?:{name}) licen[cs]e"),
    (10, "spdx", "spdx licen[cs]e identifier (?:{name})"),
)
# short names that stand for a licence without further words if a version follows, as in GPLv3
SHORT_NAMES = ("gpl", "lgpl", "agpl", "mpl", "epl", "cddl", "eupl")
# sentences that only the licence's own text or its standard file header holds: label, keyword, words
BODIES = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2", "licen", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
)
# elements that Creative Commons notices combine after "cc by"
COMMONS = {"nc": "nc|noncommercial|non commercial", "sa": "sa|sharealike|share alike", "nd": "nd|noderivs|noderivatives|no derivatives"}


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: str
    pattern: str


def signature_rules() -> list[Rule]:
    """Every wording of every family, with and without each version, licence bodies, and the Creative Commons combinations."""
    rules = [Rule(label, 50, keyword, words) for label, keyword, words in BODIES]
    for family, name, versions in FAMILIES:
        numbered = [(f"{family}-{v.replace(' ', '.').removesuffix('.0')}", f" ?(?:v(?:ersion)? ?)?{v}(?: 0)?") for v in versions]
        for priority, keyword, wording in WORDINGS:
            start = wording.format(name=name)
            rules.append(Rule(family, priority, keyword, start))
            rules += [Rule(label, priority + 5, keyword, start + version) for label, version in numbered]
        if family in SHORT_NAMES:
            rules += [Rule(label, 15, family, f"(?:gnu )?{family}{version}") for label, version in numbered]
    for parts in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        tail = "".join(f" (?:{COMMONS[p]})" for p in parts)
        label = "-".join(("cc-by", *parts))
        rules.append(Rule(label, 40 + len(parts), "cc", "cc by" + tail))
        rules.append(Rule(label, 40 + len(parts), "commons", "creative commons attribution" + tail))
    return rules


def outermost(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Detections (start, end, priority, label) that lie inside no stronger one."""
    kept: list[tuple[int, int, int, str]] = []
    for d in sorted(found, key=lambda d: (-d[2], d[0] - d[1], d[0], d[3])):
        if not any(k[0] <= d[0] and d[1] <= k[1] for k in kept):
            kept.append(d)
    return kept


class Scanner:
    """Compiled rules; finds notices in one normalised text, words joined by single spaces."""

    def __init__(self, rules: list[Rule]):
        self.by_keyword: dict[str, list[tuple[Rule, re.Pattern]]] = {}
        for r in rules:
            self.by_keyword.setdefault(r.keyword, []).append((r, re.compile(rf"(?<![^ ]){r.pattern}(?![^ ])")))

    def __call__(self, text: str) -> list[tuple[int, int, int, str]]:
        found = []
        for keyword, rules in self.by_keyword.items():
            if keyword in text:
                found += [(m.start(), m.end(), r.priority, r.label) for r, p in rules for m in p.finditer(text)]
        return outermost(found)


SCHEMA = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()), T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()), T.StructField("score", T.DoubleType()),
])
_SEP, _WORD = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORDS = re.compile(_WORD + b"+")
# every rule and base phrase needs one of these, so texts without them are only counted
GATE = re.compile(rb"licen[cs]e|spdx|commons|(?<!" + _WORD + rb")cc(?!" + _WORD + rb")|under|hereby|redistribution|warranty|unencumbered|(?<!" + _WORD + rb")(?:[al]?gpl|mpl|epl|cddl|eupl)|(?:subject" + _SEP + rb"+to|(?:governed|covered)" + _SEP + b"+by)")


def scan_text(raw: bytes, scanner: Scanner) -> tuple[int, int | None, int | None, str, str, float]:
    """Base places, smallest and largest start word, base labels, all labels and score of one lower-case text."""
    if not GATE.search(raw):
        return 0, None, None, "", "", 0.0
    text = b" ".join(WORDS.findall(raw)).decode("utf-8")
    starts, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        for m in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", text):
            starts.append(text.count(" ", 0, m.start()))
            base.add(label)
    found = scanner(text)
    labels = base | {d[3] for d in found}
    score = 1.0 if base else max((d[2] for d in found), default=0) / 50
    return len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Licence findings per row.

    ``n_base``, ``first_word`` and ``last_word`` tell how often, and between
    which start words, base phrases stand; ``labels`` adds what the signature
    rules find; ``score`` is 1 with a base phrase, else the best rule's
    priority as a share of 50, or 0.
    """
    rules = rules or signature_rules()
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType), *SCHEMA.fields])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            for row, stop, data, offsets in chunks(batch.column(1)):
                counts = np.diff(split(data, offsets, ALNUM).first)
                raw = LOWER[data].tobytes()
                found = [scan_text(raw[a:b], scanner) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                columns = [pa.array(c, k) for c, k in zip([counts, *zip(*found, strict=True)], kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, stop - row), *columns], schema.names)

    return df.select(id_col, text_col).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
