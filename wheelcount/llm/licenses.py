"""Recognise licences by their sentences and the order these come in.

Every sentence is normalised and looked up among known licence sentences. The identifiers found,
in their order in the text, are then matched against rules, more demanding ones first. All of it
is column expressions on one row, so texts are neither shuffled nor sent to Python.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRANT = "this program is free software{} you can redistribute it and/or modify it under the terms of the gnu {}general public license"
_LATER = " as published by the free software foundation{} either version {} of the license, or (at your option) any later version"
_CC = {"by": "attribution", "by-sa": "attribution-sharealike", "by-nd": "attribution-noderivatives", "by-nc": "attribution-noncommercial",
       "by-nc-sa": "attribution-noncommercial-sharealike", "by-nc-nd": "attribution-noncommercial-noderivatives"}

#: Licence sentences by identifier, normalised as ``_sentences`` does it. No two may be equal.
SENTENCES = {
    "apache2-name": "licensed under the apache license, version 2.0",
    "apache2-header": 'licensed under the apache license, version 2.0 (the "license"); you may not use this file except in compliance with the license',
    "apache2-asf": 'the asf licenses this file to you under the apache license, version 2.0 (the "license"); you may not use this file except in compliance with the license',
    "apache2-title": "apache license version 2.0, january 2004 http://www.apache.org/licenses",
    "apache2-short-title": "apache license version 2.0, january 2004",
    "apache2-use": "you may not use this file except in compliance with the license",
    "apache2-copy": "you may obtain a copy of the license at http://www.apache.org/licenses/license-2.0",
    "mit-name": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": 'permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "software"), to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software is furnished to do so, subject to the following conditions: the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software',
    "mit-permission": 'permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "software"), to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software is furnished to do so, subject to the following conditions',
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": 'the software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement',
    "gpl3-name": "this work is licensed under the gnu general public license, version 3",
    "gpl3-title": "gnu general public license version 3, 29 june 2007",
    "gpl3-grant": _GRANT.format(":", "") + _LATER.format(",", "3"),
    "gpl3-only-grant": _GRANT.format(":", "") + " as published by the free software foundation, version 3",
    "gpl2-title": "gnu general public license version 2, june 1991",
    "gpl2-grant": _GRANT.format(";", "") + _LATER.format(";", "2"),
    "gpl2-only-grant": _GRANT.format(";", "") + " as published by the free software foundation; version 2",
    "gpl2-only-version": _GRANT.format(";", "") + " version 2 as published by the free software foundation",
    "gpl-apply": "how to apply these terms to your new programs",
    "lgpl3-title": "gnu lesser general public license version 3, 29 june 2007",
    "lgpl3-grant": _GRANT.format(":", "lesser ") + _LATER.format(",", "3"),
    "lgpl21-title": "gnu lesser general public license version 2.1, february 1999",
    "lgpl21-grant": _GRANT.format(";", "lesser ") + _LATER.format(";", "2.1"),
    "lgpl-apply": "how to apply these terms to your new libraries",
    "agpl3-title": "gnu affero general public license version 3, 19 november 2007",
    "agpl3-grant": _GRANT.format(":", "affero ") + _LATER.format(",", "3"),
    "mpl2-notice": "this source code form is subject to the terms of the mozilla public license, v. 2.0",
    "mpl2-title": "mozilla public license version 2.0",
    "cc0-title": "cc0 1.0 universal",
    "cc0-waiver": "to the extent possible under law, the person who associated cc0 with this work has waived all copyright and related or neighboring rights to this work",
    "isc-grant": "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "bsd-conditions": "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
} | {
    f"cc-{short}4-{kind}": sentence
    for short, long in _CC.items()
    for kind, sentence in {
        "name" if short == "by-nc" else "short": f"licensed under cc {short} 4.0",
        "work": f"this work is licensed under cc {short} 4.0",
        "long" if short == "by-nc" else "name": f"this work is licensed under a creative commons {long} 4.0 international license",
        "title": f"creative commons {long} 4.0 international public license",
    }.items()
}

#: Licences in the order in which they are tried: the sentences they need, one after the other.
#: The full GNU texts end with a model notice, which is part of them and grants no later version.
RULES = (
    ("BSD-4-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-conditions", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "as-is")),
    ("MIT", ("mit-permission", "mit-condition", "as-is")),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-licensed",)),
    ("Apache-2.0", ("apache2-name",)),
    ("Apache-2.0", ("apache2-header",)),
    ("Apache-2.0", ("apache2-asf",)),
    ("Apache-2.0", ("apache2-title",)),
    ("Apache-2.0", ("apache2-short-title",)),
    ("Apache-2.0", ("apache2-use", "apache2-copy")),
    ("GPL-3.0-only", ("gpl3-title", "gpl-apply", "gpl3-grant")),
    ("GPL-2.0-only", ("gpl2-title", "gpl-apply", "gpl2-grant")),
    ("LGPL-2.1-only", ("lgpl21-title", "lgpl-apply", "lgpl21-grant")),
    ("AGPL-3.0-only", ("agpl3-title", "gpl-apply", "agpl3-grant")),
    ("GPL-3.0-or-later", ("gpl3-grant",)),
    ("GPL-3.0-only", ("gpl3-name",)),
    ("GPL-3.0-only", ("gpl3-only-grant",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("GPL-2.0-or-later", ("gpl2-grant",)),
    ("GPL-2.0-only", ("gpl2-only-grant",)),
    ("GPL-2.0-only", ("gpl2-only-version",)),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("LGPL-3.0-or-later", ("lgpl3-grant",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("LGPL-2.1-or-later", ("lgpl21-grant",)),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("AGPL-3.0-or-later", ("agpl3-grant",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-release",)),
    *((f"CC-{short.upper()}-4.0", (f"cc-{short}4-{kind}",)) for short in _CC for kind in ("name", "short", "work", "long", "title")
      if f"cc-{short}4-{kind}" in SENTENCES),
)

#: Marks that comments begin lines with, and blanks.
_MARKS = r"[\s*#/;%>|-]*"
#: List items. A star may also begin a line of a comment, so it counts only after a colon or another mark, or
#: unindented, and before a capital. A number after "version" is none.
_ITEM = "|".join((
    r":[\s*#/;%>|]*\s\*\s+(?=\p{Lu})",
    r":[\s*#/;%>|-]*\s(?:[-•–]|\(?(?:\d{1,2}|[a-zA-Z])[.)])\s+",
    r"\n\*[ \t]+(?=\p{Lu})",
    r"\n[ \t]*[*#/;%>|]+[ \t]+[*•–-][ \t]+",
    r"\n[ \t]*[-•–][ \t]+",
    r"(?<![Vv]ersion\s{0,2})\n[ \t*#/;%>|-]*(?:\d{1,2}\.|\(?\d{1,2}\))[ \t]+(?=\p{Lu})",
))
#: How licence notices begin. They may follow a line that has no full stop.
_OPENING = (
    r"copyright (?!notice|holder|owner|law|license)|licensed under|released under|this work is|permission (?:is hereby|to use)|"
    r"redistributions? (?:and use|of source|in binary)|this (?:program|library) is free|this source code form is"
)
#: Words that each project fills in with its own names, and what stands in SENTENCES instead.
_NAMES = (
    (r"^.{1,80}? is free software(?=[:;] you can)", "this program is free software"),
    (r"^neither the names? of .{1,200}? nor the names of (?:its |their )?contributors", "neither the name of the copyright holder nor the names of its contributors"),
    (r"^(all advertising materials mentioning features or use of this software must display the following acknowledg)e?ment.*", "$1ement"),
)


def scan_licenses(
    docs: DataFrame,
    sentences: dict[str, str] = SENTENCES,
    rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES,
) -> DataFrame:
    """Licences of every document: ``doc_id``, ``licenses``, ``sentences``, ``unmatched``.

    ``sentences`` are the identifiers found, in text order. A rule matches if its identifiers follow
    each other among them, other licence sentences between them allowed; what it used is spent
    before the next rule is tried. ``licenses`` holds the names that matched, each once, and
    ``unmatched`` the identifiers that no rule used. All three are empty for null, empty or other texts.
    Repeated rows are each returned.
    """
    known = F.create_map(*(F.lit(x) for name, sentence in sentences.items() for x in (sentence, name)))
    found = F.transform(_sentences(F.col("text")), lambda s: F.try_element_at(known, s))
    # Splitting a text into sentences is the costly part; one without any telling word has none of these.
    lower = F.lower("text")
    telling = reduce(Column.__or__, (F.contains(lower, F.lit(word)) for word in telling_words(sentences.values())), F.lit(False))
    found = F.when(telling, F.filter(found, F.isnotnull)).otherwise(F.array().cast("array<string>"))
    # Each identifier stands in the string between bars, so no name is found inside another.
    scanned = docs.select("doc_id", found.alias("sentences"))
    state = scanned.withColumn("rest", F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")))
    state = state.withColumn("matched", F.array().cast("array<string>"))
    for name, wanted in rules:
        # From the end of the last match to the next of each identifier, never trying a later one instead:
        # the time stays in proportion to the number of sentences.
        pattern = r"\G" + "".join(rf"(?>(.*?)\|{_quoted(w)}\|)" for w in wanted)
        kept = "".join(f"${i + 1}" for i in range(len(wanted)))  # what stood before and between
        hit = F.col("rest").rlike(pattern)
        state = state.select(
            "doc_id", "sentences",
            F.when(hit, F.regexp_replace("rest", pattern, kept)).otherwise(F.col("rest")).alias("rest"),
            F.when(hit, F.array_append("matched", F.lit(name))).otherwise(F.col("matched")).alias("matched"),
        )
    unmatched = F.filter(F.split("rest", r"\|+"), lambda s: s != "")
    return state.select("doc_id", F.array_distinct("matched").alias("licenses"), "sentences", unmatched.alias("unmatched"))


def telling_words(sentences: Iterable[str]) -> list[str]:
    """A few words such that every sentence holds at least one of them, as they stand in a text.

    Words that ``_NAMES`` may have put in place of a project's own don't count.
    """
    filled = {"this", "program", "name", "names", "copyright", "holder", "its", "acknowledgement"}
    left = [{w for w in re.findall(r"[a-z]+", s) if w not in filled} or {s} for s in sentences]
    left = [{w for w in words if len(w) > 6} or words for words in left]  # long words are rarer in other texts
    words = []
    while left:
        counts = Counter(word for sentence in left for word in sentence)
        words.append(max(counts, key=lambda word: (counts[word], len(word), word)))
        left = [sentence for sentence in left if not any(words[-1] in word for word in sentence)]
    return words


def _sentences(text: Column) -> Column:
    """Normalised sentences: lower case, single blanks, straight quotes, no punctuation at the ends.

    They end at a full stop, question or exclamation mark before a blank, at a blank line, before a
    list item and before a line that opens a licence notice. Other line breaks, and the marks that
    comments begin lines with, are blanks.
    """
    end = "\u2029"  # the paragraph separator
    whole = F.regexp_replace(F.translate(text, "“”‘’\r", "\"\"'' "), _ITEM, end)
    whole = F.regexp_replace(whole, rf"\n{_MARKS}\n{_MARKS}", end)
    whole = F.lower(F.regexp_replace(whole, rf"(?<![\s*#/])[\s*#/]*\n{_MARKS}", "\n"))
    parts = F.split(whole, rf"{end}|(?<=[.!?])(?<!\bv\.)\s+|(?<!this work is)\n(?={_OPENING})")

    def normal(sentence: Column) -> Column:
        sentence = F.regexp_replace(F.regexp_replace(sentence, r"\s+", " "), r"^[\s\p{P}]+", "")
        sentence = F.rtrim(sentence, F.lit(" .!?:;,*/#>=_-"))
        for pattern, standard in _NAMES:
            sentence = F.regexp_replace(sentence, pattern, standard)
        return sentence

    return F.transform(parts, normal)


def _quoted(name: str) -> str:
    return rf"\Q{name}\E"
