"""Recognising licences by their sentences.

Licence texts are made of standard sentences. Every sentence of a document is normalised
and stands for the identifiers of all known licence sentences whose words it holds, in the
order in which they stand there: notices often join two with a comma. A licence is then an ordered run of identifiers. Rules are tried in order, the
most specific first, and a run that one rule has explained is not used again, so that a
BSD notice with three clauses is not also reported as one with two.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Identifier of each known licence sentence and words that only it holds, normalised.
SENTENCES: dict[str, str] = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "mit-warranty": "the software is provided as is without warranty of any kind",
    "mit-liability": "in no event shall the authors or copyright holders be liable for any claim",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose",
    "isc-warranty": "the software is provided as is and the author disclaims all warranties",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-warranty": "this software is provided by the copyright holders and contributors as is",
    "bsd-regents": "this software is provided by the regents and contributors as is",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-warranty": "distributed under the license is distributed on an as is basis",
    "gpl-grant": "you can redistribute it and or modify it under the terms of the gnu general public license",
    "lgpl-grant": "you can redistribute it and or modify it under the terms of the gnu lesser general public license",
    "agpl-grant": "you can redistribute it and or modify it under the terms of the gnu affero general public license",
    "gpl-2-later": "either version 2 of the license or at your option any later version",
    "gpl-3-later": "either version 3 of the license or at your option any later version",
    "gpl-2-1-later": "either version 2 1 of the license or at your option any later version",
    "gpl-2-only": "version 2 of the license",
    "gpl-2-published": "version 2 as published by the free software foundation",
    "mpl-grant": "subject to the terms of the mozilla public license v 2 0",
    "public-domain": "this is free and unencumbered software released into the public domain",
    "mit-name": "under the mit license",
    "apache-name": "under the apache license version 2 0",
    "apache-short-name": "under the apache license 2 0",
    "gpl-3-name": "under the gnu general public license version 3",
    "gpl-2-name": "under the gnu general public license version 2",
    "lgpl-3-name": "under the gnu lesser general public license version 3",
    "agpl-3-name": "under the gnu affero general public license version 3",
    "cc-by-nc-name": "under cc by nc 4 0",
    "cc-by-sa-name": "under cc by sa 4 0",
    "cc-by-name": "under cc by 4 0",
    "cc0-name": "under cc0 1 0",
    "cc-by-nc-title": "creative commons attribution noncommercial 4 0 international",
    "cc-by-sa-title": "creative commons attribution sharealike 4 0 international",
    "cc-by-title": "creative commons attribution 4 0 international",
}

#: Licences and the runs of sentences that state them, most specific first.
RULES: list[tuple[str, list[str]]] = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names", "bsd-warranty"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names", "bsd-regents"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-regents"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty", "mit-liability"]),
    ("ISC", ["isc-grant", "isc-warranty"]),
    ("Apache-2.0", ["apache-grant", "apache-comply", "apache-copy", "apache-warranty"]),
    ("GPL-3.0-or-later", ["gpl-grant", "gpl-3-later"]),
    ("GPL-2.0-or-later", ["gpl-grant", "gpl-2-later"]),
    ("GPL-2.0-only", ["gpl-grant", "gpl-2-only"]),
    ("GPL-2.0-only", ["gpl-grant", "gpl-2-published"]),
    ("LGPL-3.0-or-later", ["lgpl-grant", "gpl-3-later"]),
    ("LGPL-2.1-or-later", ["lgpl-grant", "gpl-2-1-later"]),
    ("AGPL-3.0-or-later", ["agpl-grant", "gpl-3-later"]),
    ("MPL-2.0", ["mpl-grant"]),
    ("Unlicense", ["public-domain"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache-name"]),
    ("Apache-2.0", ["apache-short-name"]),
    ("GPL-3.0", ["gpl-3-name"]),
    ("GPL-2.0", ["gpl-2-name"]),
    ("LGPL-3.0", ["lgpl-3-name"]),
    ("AGPL-3.0", ["agpl-3-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC0-1.0", ["cc0-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-title"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-title"]),
    ("CC-BY-4.0", ["cc-by-title"]),
]

#: What a normalised sentence about licensing holds; unknown sentences with it are counted.
ABOUT_LICENSING = "licen[sc]e|copyright|warrant|permi(t|ssion)|redistribut|public domain|under cc|endorse|advertising materials|liable|copy of the|option any later"
#: Common words, which tell little of a sentence.
COMMON = {"under", "version", "this", "that", "with", "from", "your", "free", "of", "the", "by", "to", "and", "or", "is", "at", "may"}
#: A licence that is named closely after one of these is not given.
NOT_GIVEN = r"(?<! (?:not|never|no longer) [a-z ]{0,24})"
#: A tag in a source file, and the licences that it names.
TAG = r"(?i)spdx-license-identifier:[ \t]*([(]?[a-z0-9][a-z0-9.+-]*(?:[ \t()]+(?:or|and|with)[ \t()]+[a-z0-9.+-]+)*)"


def _telling_word(sentence: str) -> str:
    """The longest uncommon word of a sentence, which no line break can part."""
    words = sentence.split()
    return max([w for w in words if w not in COMMON] or words, key=len)


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[tuple[str, Sequence[str]]] = tuple(RULES),
) -> DataFrame:
    """Licences stated in every whole text: ``doc_id, licenses, sentence_ids, unknown_sentences``.

    ``licenses`` lists the rules that match, in the order of ``rules`` and each name once;
    ``sentence_ids`` the known sentences as they stand in the text; ``unknown_sentences``
    counts others that speak of licensing, for a person to look at. A sentence ends at
    ``. ! ? ; :`` before white space (not at the ``v.`` of a version) or at a line without
    words, such as an empty one or a lone comment mark; other line breaks and comment marks
    don't split it. Where the words of two known sentences overlap, the one that starts first
    counts, and of those that start together the one that ``sentences`` lists first. A licence
    named as one that is not given ("not released under ...") doesn't count, and SPDX tags add the
    licences that they name, in upper or lower case as written. Null
    and empty texts have none. Repeated rows are scanned one by one, other columns are
    ignored, and an empty table gives an empty result.
    """
    known = F.from_json(F.lit(json.dumps({w: i for i, w in reversed(sentences.items())})), "map<string, string>")
    phrases = "|".join((NOT_GIVEN if w.startswith("under ") else "") + re.escape(w) for w in sentences.values())
    any_known = F.lit(f"(?<= )({phrases})(?= )")
    telling = f"(?<![a-z0-9])({'|'.join(sorted({re.escape(_telling_word(w)) for w in sentences.values()}))})(?![a-z0-9])|{ABOUT_LICENSING}"
    steps = F.from_json(
        F.lit(json.dumps([{"name": n, "run": f" {'  '.join(ids)} "} for n, ids in rules])), "array<struct<name: string, run: string>>"
    )
    ends = r"(?<=[.!?;:])(?<!\bv\.)\s+|\n[^\p{L}\p{N}]*\n"
    # Most texts hold no telling word at all, and are done with one search.
    about = F.when(F.lower("text").rlike(telling), F.filter(F.split(F.lower("text"), ends), lambda s: s.rlike(telling)))
    plain = F.transform(about, lambda s: F.concat(F.lit(" "), F.trim(F.regexp_replace(s, "[^a-z0-9]+", " ")), F.lit(" ")))
    none = F.array().cast("array<string>")
    tags = F.flatten(F.transform(F.regexp_extract_all("text", F.lit(TAG), F.lit(1)), lambda t: F.split(F.regexp_replace(t, r"(?i)[()]|\s+with\s+\S+", ""), r"(?i)\s+(?:or|and)\s+")))
    tagged = F.when(F.lower("text").contains("spdx-license-identifier:"), F.transform(tags, F.trim))
    cued = documents.select("doc_id", F.coalesce(plain, none).alias("plain"), F.coalesce(tagged, none).alias("tagged"))
    marks = F.transform("plain", lambda s: F.transform(F.regexp_extract_all(s, any_known), lambda words: known[words]))
    marked = cued.select("doc_id", "tagged", "plain", marks.alias("marks")).select(
        "doc_id",
        "tagged",
        F.flatten("marks").alias("sentence_ids"),
        F.size(F.filter(F.arrays_zip("plain", "marks"), lambda s: (F.size(s["marks"]) == 0) & s["plain"].rlike(ABOUT_LICENSING))).alias("unknown_sentences"),
    )
    start = F.struct(
        F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" ")).alias("rest"), F.array().cast("array<string>").alias("names")
    )
    explained = F.aggregate(
        steps,
        start,
        lambda state, rule: F.when(
            state["rest"].contains(rule["run"]),
            F.struct(
                F.replace(state["rest"], rule["run"], F.lit(" | ")).alias("rest"),
                F.array_union(state["names"], F.array(rule["name"])).alias("names"),
            ),
        ).otherwise(state),
        lambda state: state["names"],
    )
    stated = F.when(F.size("sentence_ids") > 0, explained).otherwise(none)
    return marked.select("doc_id", F.array_union(stated, "tagged").alias("licenses"), "sentence_ids", "unknown_sentences")
