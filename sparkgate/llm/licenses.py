"""License scan: which licenses a text grants, from ordered signature rules.

Each license family is written once, by name; the phrases that grant a license
turn every name into several signatures.  Common licenses are also known by their
own wording, for notices without a title.  A signature is searched only if its
keyword occurs in the text.  Longer and more specific signatures come first, and
a detection that lies within one of higher priority is dropped, so "GNU Lesser
General Public License" doesn't also count as the general one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import cache
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.llm.common import read_table

#: Words: runs of digits, lower-case letters and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Phrases that count wherever their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

VERSION = r"(?: (?:version|v))?(?: ?[0-9]+(?: [0-9]+)?)?(?: or (?:any )?later(?: version)?)?"
#: Label, keyword that every match holds, and the names of a license as word patterns.
LICENSES = (
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "library general", "(?:gnu )?library general public"),
    ("lgpl", "lgpl", "lgpl"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation"),
    ("gpl", "general public", "(?:gnu )?general public"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("apache", "apache", "apache(?: software)?"),
    ("mit-0", "mit 0", "mit 0"),
    ("mit", "mit", "mit(?: x11)?"),
    ("mit", "expat", "expat(?: x11)?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("bsd", "berkeley", "berkeley(?: style)?"),
    ("isc", "isc", "isc"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl", "mpl", "mpl"),
    ("epl", "eclipse", "eclipse public"),
    ("edl", "eclipse dist", "eclipse distribution"),
    ("cddl", "common development", "common development and distribution"),
    ("cpl", "common public", "common public"),
    ("eupl", "european union", "european union public"),
    ("osl", "open software", "open software"),
    ("afl", "academic free", "academic free"),
    ("artistic", "artistic", "(?:perl )?artistic"),
    ("boost", "boost", "boost software"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("python", "python", "python(?: software foundation)?"),
    ("php", "php", "php"),
    ("ruby", "ruby", "ruby"),
    ("openssl", "openssl", "openssl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "unlicense"),
    ("ms-pl", "microsoft public", "microsoft public"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal"),
    ("ofl", "open font", "(?:sil )?open font"),
    ("odbl", "open database", "(?:open data commons )?open database"),
    ("odc-by", "open data commons", "open data commons attribution"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "creative commons zero", "creative commons zero"),
    ("cc-by-nc-sa", "by nc sa", "(?:cc|creative commons) by nc sa"),
    ("cc-by-nc-nd", "by nc nd", "(?:cc|creative commons) by nc nd"),
    ("cc-by-nc", "by nc", "(?:cc|creative commons) by nc"),
    ("cc-by-sa", "by sa", "(?:cc|creative commons) by sa"),
    ("cc-by-nd", "by nd", "(?:cc|creative commons) by nd"),
    ("cc-by", "by", "(?:cc|creative commons) by"),
    ("cc-by-nc-sa", "commercial share", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "commercial no", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc", "attribution noncommercial", "creative commons attribution noncommercial"),
    ("cc-by-nc", "attribution non commercial", "creative commons attribution non commercial"),
    ("cc-by-sa", "attribution sharealike", "creative commons attribution sharealike"),
    ("cc-by-sa", "attribution share alike", "creative commons attribution share alike"),
    ("cc-by-nd", "attribution no", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by", "creative commons", "creative commons attribution"),
)
#: What grants a license, most explicit first, with how sure a match is.
GRANTS = (
    (r"spdx license identifier {name}{version}", 1.0),
    (r"(?:licensed|released|distributed|published|available|provided) (?:to you )?under (?:the |a )?(?:terms of (?:the )?)?{name}(?: (?:public )?licen[cs]e)?{version}", 0.95),
    (r"(?:may|can) (?:be )?(?:use|copy|used|copied|redistributed?|modify|modified)(?: \w+){{0,12}} under (?:the )?terms of (?:the )?{name}(?: licen[cs]e)?{version}", 0.9),
    (r"subject to (?:the )?(?:terms of (?:the )?)?{name}(?: licen[cs]e){version}", 0.85),
    (r"(?:see|read) (?:the )?{name} licen[cs]e{version}", 0.6),
    (r"{name} licen[cs]e{version}", 0.7),
)
MIT_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
BSD_GRANT = "redistribution and use in source and binary forms with or without modification are permitted"
ISC_GRANT = (
    "permission to use copy modify(?: and)?(?: or)? distribute this software for any purpose "
    "with or without fee is hereby granted"
)
#: Room for the conditions between a grant and the clause that tells its variants apart.
CONDITIONS = r"(?: [^ ]+){0,140}?"
NO_ENDORSEMENT = rf"{CONDITIONS} endorse or promote products"
#: Label, keyword that every match holds, and characteristic wording of a license.  Of
#: variants that match the same words, the first counts.
WORDINGS = (
    ("mit-0", "furnished to do so the software is", rf"{MIT_GRANT}{CONDITIONS} furnished to do so the software is provided"),
    ("ncsa", "to deal with the software", rf"{MIT_GRANT}(?: and associated documentation files)?(?: the software)? to deal with the software"),
    ("mit", "any person obtaining a copy of this software", MIT_GRANT),
    ("bsd-4-clause", "all advertising materials", rf"{BSD_GRANT}{CONDITIONS} all advertising materials mentioning features{NO_ENDORSEMENT}"),
    ("bsd-3-clause", "endorse or promote products", rf"{BSD_GRANT}{NO_ENDORSEMENT}"),
    ("bsd-2-clause", "with the distribution this software is provided", rf"{BSD_GRANT}{CONDITIONS} with the distribution this software is provided"),
    ("bsd", "redistribution and use in source and binary forms", BSD_GRANT),
    ("0bsd", "fee is hereby granted the software is provided", rf"{ISC_GRANT} the software is provided"),
    ("isc", "with or without fee is hereby granted", ISC_GRANT),
    ("postgresql", "without a written agreement", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "permission is granted to anyone to use this software", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("boost", "any person or organization obtaining a copy", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl", "obtaining a copy of the font software", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("apache", "prepare derivative works of publicly display", "copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work"),
    ("artistic", "semblance of artistic control", "the copyright holder maintains some semblance of artistic control"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck you want to", "you just do what the fuck you want to"),
    ("cc0", "waived all copyright", "waived all copyright and related or neighboring rights"),
)
#: Without any of these there is no license text to search.
HINTS = ("licen", "spdx", "under", "permission", "redistribution", "semblance", "unencumbered", "fuck", "waived")


class Signature(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern
    score: float


@cache
def signatures() -> tuple[Signature, ...]:
    """The wordings and every license name in every granting phrase, in order of priority."""
    wordings = tuple(
        Signature(label, keyword, re.compile(rf"\b{wording}\b"), 0.95) for label, keyword, wording in WORDINGS
    )
    return wordings + tuple(
        Signature(label, keyword, re.compile(rf"\b{grant.format(name=name, version=VERSION)}\b"), score)
        for grant, score in GRANTS
        for label, keyword, name in LICENSES
    )


def detect(words: str) -> list[tuple[str, int, int, float]]:
    """Detections (label, start, end, score) in space-joined words, by place.

    Of two detections of which one contains the other, the longer stays; of two
    with equal extent, the one of higher priority.
    """
    found = [
        (s.label, *m.span(), s.score)
        for s in signatures() if s.keyword in words
        for m in s.pattern.finditer(words)
    ]
    kept, reached = [], 0
    for one in sorted(found, key=lambda f: (f[1], -f[2])):  # stable: priority decides among equals
        if one[2] > reached:
            kept.append(one)
            reached = one[2]
    return kept


def scan(text: str | None) -> dict:
    """Word count, places of the phrases and detections of one text, in word positions."""
    lowered = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    words = WORD.findall(lowered)
    out: dict = {"n_words": len(words), "phrases": [], "licenses": []}
    if not any(hint in lowered for hint in HINTS):
        return out
    joined = " ".join(words)
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))

    def word_at(position: int) -> int:
        return bisect_right(starts, position) - 1

    for phrase, label in PHRASES.items():
        for m in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", joined):
            out["phrases"].append((label, word_at(m.start())))
    for label, start, end, score in detect(joined):
        out["licenses"].append((label, word_at(start), word_at(end) + 1, score))
    return out


SCAN = (
    "struct<n_words: long, phrases: array<struct<label: string, word: long>>, "
    "licenses: array<struct<label: string, start: long, end: long, score: double>>>"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add ``license_scan``: words, phrase places and license detections of each whole text.

    ASCII letters compare without case.  Null and empty texts have no words and no
    detections.  A column of that name is replaced; other columns and all rows stay.
    """
    return docs.withColumn("license_scan", F.udf(scan, SCAN, useArrow=True)("text"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license phrases and the licenses granted in every document."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    phrases, licenses = F.col("license_scan.phrases"), F.col("license_scan.licenses")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "license_scan.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["word"]).alias("first_word"),
        F.array_max(phrases["word"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"),
        joined(F.concat(phrases["label"], licenses["label"])).alias("labels"),
        F.greatest(
            F.coalesce(F.array_max(licenses["score"]), F.lit(0.0)),
            F.when(F.size(phrases) > 0, 0.5).otherwise(0.0),
        ).alias("score"),
    )
