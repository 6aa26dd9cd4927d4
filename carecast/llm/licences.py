"""Licences that texts name or quote, recognised sentence by sentence.

Licence texts are put together from a few standard sentences. Each sentence of a text is
normalised and mapped to the identifier of a known licence sentence, if it is one. The
sequence of identifiers is then matched against rules, each an ordered list of
identifiers that amounts to a licence; longer rules are tried first and use up what they
match, so a full licence text is not also reported as its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text says that it is under a licence, up to the licence's name.
UNDER = r"(licensed|released|distributed|available|published|provided) under (the )?(terms (and conditions )?of )?(the |a )?"
VERSION = r"( version)? ?v?(?P<v>\d(\.\d)?)"

# Known licence sentences, as patterns over normalised text. A group named v is the version.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "as-is": r"(the|this) software is provided .{0,60}as is",
    "no-liability": r"in no event shall .{0,120}be liable",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"neither the name of .{0,120}may be used to endorse or promote products",
    "apache-use": r"you may not use this file except in compliance with the license",
    "apache-named": r"(licensed|released|distributed|available) under (the )?(terms of )?(the )?apache license (version )?(?P<v>\d(\.\d)?)",
    "gpl-share": r"you can redistribute it and or modify it under the terms of the gnu general public license .{0,80}version (?P<v>\d)",
    "lgpl-share": r"you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license .{0,80}version (?P<v>\d(\.\d)?)",
    "gpl-hope": r"distributed in the hope that it will be useful but without any warranty",
    "gpl-copy": r"you should have received a copy of the gnu (lesser |library )?general public license",
    "agpl-named": r"(licensed|released|distributed|available) under (the )?(terms of )?(the )?gnu affero general public license( version)? ?v?(?P<v>\d)?",
    "lgpl-named": r"(licensed|released|distributed|available) under (the )?(terms of )?(the )?gnu (lesser|library) general public license( version)? ?v?(?P<v>\d(\.\d)?)?",
    "gpl-named": r"(licensed|released|distributed|available) under (the )?(terms of )?(the )?gnu general public license( version)? ?v?(?P<v>\d)?",
    "mit-named": r"(licensed|released|distributed|available) under (the )?(terms of )?(the )?mit license",
    "bsd-named": r"(licensed|released|distributed|available) under (the )?(terms of )?(the |a )?(?P<v>[23]) clause bsd license",
    "bsd-clauses": UNDER + r"bsd (?P<v>[23]) clause",
    "apache-version": UNDER + r"apache" + VERSION,
    "agpl-short": UNDER + r"(gnu )?agpl" + VERSION,
    "lgpl-short": UNDER + r"(gnu )?lgpl" + VERSION,
    "gpl-short": UNDER + r"(gnu )?gpl" + VERSION,
    "epl-named": UNDER + r"eclipse public license" + VERSION,
    "mpl-under": UNDER + r"mozilla public license" + VERSION,
    "spdx": r"spdx license identifier (?P<v>[a-z0-9.]+( (\d(\.\d)?|by|nc|nd|sa|clause|only|or later)\b)*)",
    "mpl-named": r"subject to the terms of the mozilla public license v ?\.? ?(?P<v>\d\.\d)",
    "cc-named": r"(licensed|released|distributed|available) under (a |the )?(cc|creative commons) (?P<v>(by|zero|0)( (nc|nd|sa))*( \d\.\d)?)",
    "public-domain": r"(dedicated to|released into|placed in) the public domain",
}

# Ordered sentence identifiers and the licence they amount to; {} takes the version found.
RULES = [
    (("mit-grant", "mit-notice", "as-is", "no-liability"), "MIT"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("isc-grant", "as-is", "no-liability"), "ISC"),
    (("isc-grant", "as-is"), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is", "no-liability"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "as-is", "no-liability"), "BSD-2-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-named", "apache-use"), "Apache-{}"),
    (("gpl-share", "gpl-hope", "gpl-copy"), "GPL-{}"),
    (("lgpl-share", "gpl-hope", "gpl-copy"), "LGPL-{}"),
    (("gpl-share",), "GPL-{}"),
    (("lgpl-share",), "LGPL-{}"),
    (("apache-named",), "Apache-{}"),
    (("agpl-named",), "AGPL-{}"),
    (("lgpl-named",), "LGPL-{}"),
    (("gpl-named",), "GPL-{}"),
    (("mit-named",), "MIT"),
    (("bsd-named",), "BSD-{}-Clause"),
    (("bsd-clauses",), "BSD-{}-Clause"),
    (("apache-version",), "Apache-{}"),
    (("agpl-short",), "AGPL-{}"),
    (("lgpl-short",), "LGPL-{}"),
    (("gpl-short",), "GPL-{}"),
    (("epl-named",), "EPL-{}"),
    (("mpl-under",), "MPL-{}"),
    (("spdx",), "{}"),
    (("mpl-named",), "MPL-{}"),
    (("cc-named",), "CC-{}"),
    (("public-domain",), "Public-Domain"),
]

# Parts of licence names that are not written in capitals.
SPELLED = {"apache": "Apache", "clause": "Clause", "only": "only", "or": "or", "later": "later"}

PATTERNS = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
ORDERED = sorted(RULES, key=lambda rule: -len(rule[0]))
# Every known sentence holds one of these, so other sentences need no pattern.
SIGNS = (
    "licen", "permi", "software", "liable", "redistribut", "endorse", "warrant",
    r"public[\W_]+domain", r"creative[\W_]+commons", r"under[\W_]+(?:(?:a|the)[\W_]+)?cc[\W_]",
)
SIGNED = re.compile("|".join(SIGNS), re.IGNORECASE)
# A version belongs to the licence named before it, as in "v. 2.0" and "; either version 2", and an
# identifier to the words that announce it.
SENTENCE_END = re.compile(
    r"(?<=[.!?])(?<!\bv\.)\s++|(?<=[;:])(?<!identifier:)\s++(?!\W{0,20}(?:either\W{1,20})?version\b)|\n\s*\n", re.IGNORECASE
)


def normalised(sentence: str) -> str:
    """Lower case, British and American spelling alike, comment marks and punctuation as spaces."""
    plain = re.sub(r"[^\w.]+|(?<!\d)\.|\.(?!\d)|_", " ", sentence.lower().replace("licence", "license"))
    return " ".join(plain.split())


def recognised(text: str | None) -> list[tuple[str, str]]:
    """(identifier, version) of each known licence sentence, in text order."""
    found, source = [], text or ""
    if not SIGNED.search(source):
        return found
    for sentence in SENTENCE_END.split(source):
        if SIGNED.search(sentence):
            plain = normalised(sentence)
            hits = ((m.start(), name, m.groupdict().get("v") or "") for name, p in PATTERNS.items() if (m := p.search(plain)))
            found += [(name, version) for _, name, version in sorted(hits)]
    return found


def licences(sentences: list[tuple[str, str]]) -> list[str]:
    """Licences that a sequence of sentence identifiers amounts to, each once, in order."""
    names, used, found = [name for name, _ in sentences], [False] * len(sentences), []
    for rule, licence in ORDERED:
        for i in range(len(names) - len(rule) + 1):
            span = slice(i, i + len(rule))
            if tuple(names[span]) == rule and not any(used[span]):
                used[span] = [True] * len(rule)
                version = next((v for _, v in sentences[span] if v), "")
                named = "-".join(SPELLED.get(part, part.upper()) for part in version.split())
                found.append((i, licence.format(named).removesuffix("-")))
    return list(dict.fromkeys(licence for _, licence in sorted(found)))


def find_licences(documents: DataFrame) -> DataFrame:
    """``documents`` with licences and licence_sentences, arrays that are often empty.

    Whole texts are read; null and empty texts name nothing. licence_sentences has the
    identifiers found, also those that no rule makes a licence of. Input columns of these
    names are replaced.
    """
    kind = "struct<licences:array<string>,licence_sentences:array<string>>"
    arrow = pa.struct([("licences", pa.list_(pa.string())), ("licence_sentences", pa.list_(pa.string()))])

    @F.arrow_udf(kind)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [recognised(t.as_py()) for t in texts]
            yield pa.array([{"licences": licences(s), "licence_sentences": [n for n, _ in s]} for s in found], arrow)

    scanned = documents.drop("licences", "licence_sentences").withColumn("_found", scan(F.col("text")))
    return scanned.select("*", "_found.licences", "_found.licence_sentences").drop("_found")
