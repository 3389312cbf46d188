"""License statements found by ordered signature rules.

A text is reduced to its lower-case words with one space between them, so punctuation, case and line
breaks don't matter. Each rule is a regular expression with a label, a priority and a keyword; it runs
only on texts that hold the keyword. Of overlapping detections, one that lies inside another of the same
or a higher priority is dropped, so "creative commons attribution" inside "creative commons attribution
noncommercial 4 0" does not count as a license of its own.

Three grant phrases are always reported, whatever the other rules find around them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.frames import documents, with_columns_of_text

#: Phrases that are always reported, and their labels.
GRANTS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Priorities: a full grant or identifier, a license's name with its version, a bare name.
GRANT, VERSIONED, NAMED = 3, 2, 1
#: How sure each makes us that the text is under a license.
CERTAINTY = {GRANT: 1.0, VERSIONED: 0.8, NAMED: 0.5}


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: bytes
    pattern: re.Pattern


#: Licenses with versions: label, keyword, names as they are written, versions.
VERSIONED_NAMES = [
    ("gpl", "general public", "(?:gnu )?general public licen[sc]e", ["1", "2", "3"]),
    ("gpl", "gpl", "(?:gnu )?gpl", ["1", "2", "3"]),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public licen[sc]e", ["2", "2 1", "3"]),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ["2", "2 1", "3"]),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ["1", "3"]),
    ("agpl", "agpl", "(?:gnu )?agpl", ["1", "3"]),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[sc]e", ["1 1", "1 2", "1 3"]),
    ("gfdl", "gfdl", "(?:gnu )?gfdl", ["1 1", "1 2", "1 3"]),
    ("apache", "apache", "apache(?: software)? licen[sc]e", ["1", "1 1", "2"]),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ["1", "1 1", "2"]),
    ("mpl", "mpl", "mpl", ["1", "1 1", "2"]),
    ("epl", "eclipse", "eclipse public licen[sc]e", ["1", "2"]),
    ("cddl", "common development", "common development and distribution licen[sc]e", ["1", "1 1"]),
    ("cddl", "cddl", "cddl", ["1", "1 1"]),
    ("eupl", "european union", "european union public licen[sc]e", ["1", "1 1", "1 2"]),
    ("eupl", "eupl", "eupl", ["1", "1 1", "1 2"]),
    ("artistic", "artistic", "artistic licen[sc]e", ["1", "2"]),
    ("afl", "academic free", "academic free licen[sc]e", ["1 1", "2", "2 1", "3"]),
    ("osl", "open software", "open software licen[sc]e", ["1", "2", "2 1", "3"]),
    ("ofl", "open font", "(?:sil )?open font licen[sc]e", ["1", "1 1"]),
    ("lppl", "latex project", "latex project public licen[sc]e", ["1", "1 1", "1 2", "1 3"]),
    ("odbl", "open database", "open (?:data commons open )?database licen[sc]e", ["1"]),
    ("zpl", "zope", "zope public licen[sc]e", ["1 1", "2", "2 1"]),
    ("php", "php", "php licen[sc]e", ["3", "3 01"]),
    ("cecill", "cecill", "cecill", ["1", "2", "2 1"]),
]

#: Licenses without versions: label, priority, keyword, pattern.
OTHER_NAMES = [
    ("mit", NAMED, "mit", "(?:mit|expat) licen[sc]e"),
    ("mit", GRANT, "free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd-2", VERSIONED, "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?"),
    ("bsd-3", VERSIONED, "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?"),
    ("bsd-4", VERSIONED, "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?"),
    ("bsd", NAMED, "bsd", "bsd(?: style)? licen[sc]e"),
    ("bsd", GRANT, "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("isc", NAMED, "isc", "isc licen[sc]e"),
    ("isc", GRANT, "permission to use", "permission to use copy modify and or distribute this software for any purpose"),
    ("zlib", NAMED, "zlib", "zlib(?: libpng)? licen[sc]e"),
    ("boost", NAMED, "boost", "boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("unlicense", NAMED, "unlicense", "(?:the )?unlicense"),
    ("unlicense", GRANT, "unencumbered", "free and unencumbered software released into the public domain"),
    ("wtfpl", NAMED, "fuck you want", "do what the fuck you want to public licen[sc]e"),
    ("psf", NAMED, "python software", "python software foundation licen[sc]e"),
    ("ms-pl", NAMED, "microsoft public", "microsoft public licen[sc]e"),
    ("ms-rl", NAMED, "microsoft reciprocal", "microsoft reciprocal licen[sc]e"),
    ("cc0", VERSIONED, "cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", NAMED, "public domain", "(?:in|into|to) the public domain"),
    # The bare name is also a web server's, so it needs the full version or the word.
    ("apache-2", VERSIONED, "apache", "apache (?:2 0|(?:version |v ?)?2(?: 0)? licen[sc]e)"),
    ("apache-2", GRANT, "apache", "licensed under the apache license version 2 0"),
    ("all-rights-reserved", NAMED, "all rights reserved", "all rights reserved"),
]

#: Creative Commons terms by label, and how each is written in full.
CC_TERMS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
CC_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]


def _rule(label: str, priority: int, keyword: str, pattern: str) -> Rule:
    return Rule(label, priority, keyword.encode(), re.compile(f"(?<= )(?:{pattern})(?= )".encode()))


def build_rules() -> list[Rule]:
    """All rules, highest priority first."""
    rules = [_rule(*r) for r in OTHER_NAMES]
    for label, keyword, name, versions in VERSIONED_NAMES:
        rules.append(_rule(label, NAMED, keyword, name if "licen" in name else f"{name} licen[sc]e"))
        for version in versions:
            # "2" is also written "2 0"; it must not match the start of "2 1".
            number = f"{version} 0|{version}(?! [0-9] )" if " " not in version else version
            after = f"(?: licen[sc]e)?(?: as published by the free software foundation)?(?: either)?(?: version| ?v)? ?(?:{number})"
            full = f"{label}-{version.replace(' ', '.')}"
            # As in "either version 2 of the License, or (at your option) any later version".
            granted = f"{name}{after}(?: of (?:the|this) licen[sc]e)?"
            rules.append(_rule(full, VERSIONED, keyword, name + after))
            rules.append(_rule(f"{full}-or-later", GRANT, keyword, f"{granted} (?:or (?:at your option )?)?(?:any )?later(?: version)?"))
            rules.append(_rule(f"{full}-only", GRANT, keyword, f"{granted} only"))
    for terms, name in CC_TERMS.items():
        short = f"cc {terms.replace('-', ' ')}"
        long = f"creative commons {name}"
        rules.append(_rule(f"cc-{terms}", NAMED, "cc by", short))
        rules.append(_rule(f"cc-{terms}", NAMED, "creative commons", long))
        for version in CC_VERSIONS:
            full = f"cc-{terms}-{version.replace(' ', '.')}"
            rules.append(_rule(full, VERSIONED, "cc by", f"{short} {version}"))
            rules.append(_rule(full, VERSIONED, "creative commons", f"{long} {version}(?: international| unported| generic)?(?: licen[sc]e)?"))
    return sorted(rules, key=lambda r: -r.priority)


RULES = build_rules()
KEYWORDS = sorted({r.keyword for r in RULES})
_WORDS_ONLY = bytes(
    b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)
)


def plain_words(text: bytes) -> bytes:
    """The words in lower case, each with one space before and after it."""
    return b" " + re.sub(rb" {2,}", b" ", text.translate(_WORDS_ONLY)).strip(b" ") + b" "


def places(words: bytes, phrase: bytes) -> list[int]:
    """Where a phrase begins in the result of ``plain_words``, as byte positions."""
    found, at = [], words.find(b" " + phrase + b" ")
    while at >= 0:
        found.append(at + 1)
        at = words.find(b" " + phrase + b" ", at + 1)
    return found


def detect(words: bytes) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of the detections that no other one of at least their priority contains."""
    present = {k for k in KEYWORDS if k in words}
    found = sorted(
        ((m.start(), m.end(), r) for r in RULES if r.keyword in present for m in r.pattern.finditer(words)),
        key=lambda d: (-d[2].priority, d[0], -d[1]),
    )
    kept: list[tuple[int, int, Rule]] = []
    for priority in sorted({r.priority for _, _, r in found}, reverse=True):
        # The furthest end among detections that begin at or before a place tells what contains it.
        above = sorted(kept, key=lambda d: d[0])
        starts, reach = [d[0] for d in above], []
        for _, end, _ in above:
            reach.append(max(end, reach[-1]) if reach else end)
        last_end = 0
        for start, end, rule in (d for d in found if d[2].priority == priority):
            i = bisect_right(starts, start)
            if end > last_end and not (i and reach[i - 1] >= end):
                kept.append((start, end, rule))
                last_end = end
    return sorted(kept, key=lambda d: d[:2])


def word_numbers(words: bytes, positions: list[int]) -> list[int]:
    """The word number of each byte position; positions in ascending order."""
    out, number, last = [], -1, 0
    for at in positions:
        number += words.count(b" ", last, at)
        last = at
        out.append(number)
    return out


_DETECTION = "struct<label: string, first_word: bigint, words: bigint>"
_FIELDS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    f"score double, detections array<{_DETECTION}>"
)


def _scan(text: bytes) -> dict:
    words = plain_words(text)
    base = sorted((at, label) for p, label in GRANTS.items() for at in places(words, p.encode()))
    found = detect(words)
    numbers = word_numbers(words, [at for at, _ in base])
    base_labels = {label for _, label in base}
    starts = word_numbers(words, [start for start, _, _ in found])
    return {
        "n_words": words.count(b" ") - 1 if words.strip() else 0,
        "n_base": len(base),
        "first_word": numbers[0] if numbers else None,
        "last_word": numbers[-1] if numbers else None,
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(base_labels | {r.label for _, _, r in found})),
        "score": 1.0 if base else max((CERTAINTY[r.priority] for _, _, r in found), default=0.0),
        "detections": [
            {"label": r.label, "first_word": n, "words": words.count(b" ", start, end) + 1}
            for n, (start, end, r) in zip(starts, found, strict=True)
        ],
    }


def scan(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` (``text`` without nulls) with the license statements of each text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the phrases of ``GRANTS``,
    ``labels`` and ``detections`` everything found, ``score`` the surest detection.
    """
    detection = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(detection)]

    def run(texts: pa.Array) -> list[pa.Array]:
        rows = [_scan(t.as_py()) for t in texts.cast(pa.large_string()).cast(pa.large_binary())]
        names = [f.split()[0] for f in _FIELDS.split(", ")[:8]]
        return [pa.array([r[n] for r in rows], kind) for n, kind in zip(names, kinds, strict=True)]

    return with_columns_of_text(docs, run, _FIELDS, keep_text)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The license statements of every document; a text without any has empty labels and score 0.

    A null text counts as empty. Rows that repeat are read like any other.
    """
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return scan(docs, keep_text=False)


#: The part of ``license_statements`` that only depends on the grant phrases.
GRANT_PHRASES_SQL = r"""
WITH w AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), p(phrase, label) AS (VALUES
    (['under', 'the', 'mit', 'license'], 'mit'),
    (['apache', 'license', 'version', '2'], 'apache-2'),
    (['cc', 'by', 'nc'], 'cc-by-nc')
), hits AS (
    SELECT doc_id, label, i - 1 AS place
    FROM (SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS i FROM w), p
    WHERE words[i : i + len(phrase) - 1] = phrase
), found AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM hits GROUP BY doc_id
)
SELECT w.doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM w LEFT JOIN found USING (doc_id)
"""
