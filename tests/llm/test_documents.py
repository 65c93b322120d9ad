"""Line, near-duplicate, benchmark, licence, shard and token operators on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from wheelcount.llm import bpe, decontamination, licenses, line_dedup, sharding, simhash
from wheelcount.llm.components import connected_components

SCHEMA = "doc_id long, text string, position string, keep int"  # the last two clash with names used inside
BLANKS = " \t\n\x0b\x0c\r"


def frame(spark, rows, parts=3):
    return spark.createDataFrame([(i, text, "p", 1) for i, text in rows], SCHEMA).repartition(parts)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared lines, copies, one very common line, and odd ones."""
    rng = random.Random(3)
    words = [f"wörd{i}" if i % 7 == 0 else f"word{i}" for i in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    shared = [line(6) for _ in range(12)]
    rows = []
    for i in range(150):
        lines = [line(rng.randint(1, 12)) for _ in range(rng.randint(0, 6))] + rng.choices(shared, k=2)
        if i % 3:
            lines.append("  This very line stands in most documents. " if i % 2 else "THIS VERY LINE STANDS IN MOST DOCUMENTS.")
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    rows += [(200 + i, rows[i][1]) for i in range(8)]
    base = line(200).split()
    for i in range(12):
        near = list(base)
        near[rng.randrange(200)] = "changed"
        rows.append((300 + i, " ".join(near)))
    return [*rows, (400, None), (401, ""), (402, "\n\n"), (403, "x " * 30_000)]


def test_repeated_lines_stay_in_the_largest_document(spark, texts):
    key = lambda text: text.strip(BLANKS).encode().lower()
    found = defaultdict(set)
    for i, text in texts:
        for one in (text or "").split("\n"):
            found[key(one)].add(i)
    drops = lambda i, one: len(one.strip(BLANKS)) >= 20 and len(found[key(one)]) >= 3 and max(found[key(one)]) != i
    expected = {i: "\n".join(x for x in (text or "").split("\n") if not drops(i, x)) for i, text in texts}
    out = line_dedup.drop_repeated_lines(frame(spark, [*texts, texts[0], (None, texts[0][1])]))
    assert out.columns == ["doc_id", "text", "position", "keep", "n_lines", "n_dropped"]
    rows = out.collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row.doc_id is None:
            assert (row.text, row.n_dropped) == (texts[0][1], 0)
        else:
            assert row.text == expected[row.doc_id]
            if row.text or row.n_dropped < row.n_lines:
                assert row.n_lines - row.n_dropped == row.text.count("\n") + 1
    assert line_dedup.drop_repeated_lines(frame(spark, [])).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
def test_lines_that_span_batches_and_partitions(size):
    """The stream over sorted postings gives the same however they are cut."""
    import pyarrow as pa

    rng = random.Random(size)
    lines = [(rng.randrange(6), rng.randrange(2), -rng.randrange(5), n) for n in range(120)]
    lines = sorted(lines)
    docs = defaultdict(set)
    for high, low, doc, _ in lines:
        docs[high, low].add(-doc)
    expected = {n for high, low, doc, n in lines if len(docs[high, low]) >= 3 and -doc != max(docs[high, low])}
    names = ["high", "low", "doc_id", "version", "position"]
    batch = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), pa.array([-r[2] for r in rows]),
         pa.array([0] * len(rows)), pa.array([r[3] for r in rows])], names=names)
    # Parts begin anywhere but within one document's share of a line.
    cuts = [c for c in (0, 17, 18, 60, 90) if not c or lines[c - 1][:3] != lines[c][:3]] + [len(lines)]
    parts = [lines[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    stream = lambda part: iter([batch(part[i : i + size]) for i in range(0, len(part), size)])
    edges = defaultdict(list)
    for part in parts:
        for out in line_dedup._edge_lines(stream(part)):
            for row in out.to_pylist():
                edges[row["high"], row["low"]].append((row["n_docs"], row["top_doc"]))
    known = {k: (sum(n for n, _ in v), max(t for _, t in v)) for k, v in edges.items() if len(v) > 1}
    dropped = line_dedup._repeats(known, 3)
    assert {n for part in parts for out in dropped(stream(part)) for n in out["position"].to_pylist()} == expected


def test_simhash_groups_match_all_pairs(spark, texts):
    rows = simhash.simhash_groups(frame(spark, [*texts, (None, texts[3][1]), (None, "alone here")])).collect()
    marks = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if len(grams) < 5000 else None
    got = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert all(got[i].fingerprint == f"{m:016x}" for i, m in marks.items() if m is not None)
    marks = {i: int(r.fingerprint, 16) for i, r in got.items()}
    group = {i: i for i in marks}
    for _ in marks:
        new = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
        if new == group:
            break
        group = new
    assert {i: r.component_id for i, r in got.items()} == group
    assert sorted(str(r.component_id) for r in rows if r.doc_id is None) == sorted([str(group[3]), "None"])


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    """Made-up texts whose ids are repeated or missing."""
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(80)) for name in ("red", "green", "blue", "grey"))
    rows = [(9, one), (4, one), (4, one), (4, one), (None, one), (None, two), (None, two), (None, two), (5, three), (5, four), (6, four)]
    kept = corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "position", "keep"]
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(one, 4), (two, None), (three, 5), (four, 5)])


@pytest.mark.parametrize("segments", [2, 3, 4])
def test_close_fingerprints_match_all_pairs(spark, segments):
    rng = random.Random(segments)
    marks = [rng.getrandbits(64) for _ in range(20)]
    marks = list({m ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for m in marks * 6})
    signed = np.array(marks, dtype=np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    pairs = {tuple(sorted(r)) for r in simhash.close_fingerprints(nodes, 3, segments).collect()}
    assert pairs == {(i, j) for j in range(len(marks)) for i in range(j) if (marks[i] ^ marks[j]).bit_count() <= 3}


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, j) for j in range(101, 160)] + [(7, 7), (None, 3), (200, 300), (300, 200)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = dict.fromkeys(range(61), 0) | dict.fromkeys(range(100, 160), 100) | {200: 200, 300: 200}
    assert len(rows) == len(expected) and dict(map(tuple, rows)) == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_items_are_found_whole_and_changed(spark, texts):
    rng = random.Random(9)
    item = lambda n: [f"item{rng.randrange(900)}" for _ in range(n)]
    items = {1: item(40), 2: item(15), 3: item(60), 4: ["just", "three", "words"]}
    changed = [*items[3][:30], "new", *items[3][31:]]
    docs = [
        (1, " ".join(["before", *items[1], "after"])), (2, " ".join(items[2]).upper()), (3, "so " * 50 + " ".join(changed)),
        (4, "just three words"), (5, "not just three words"), (6, " ".join(items[1][:20])), (7, " ".join(items[3][3:])),
        (8, "long " * 500 + "JUST three\n words" + " long" * 500), (9, "just three just words"),
    ]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(5, None), (6, ""), (None, "a b")], "item_id long, text string")
    for block_bytes in (1 << 20, 300):  # one block, and several
        leaks = decontamination.find_leaks(frame(spark, texts + docs), benchmark, block_bytes=block_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in leaks} == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (7, 3), (8, 4)}
        kept = decontamination.drop_leaking(frame(spark, docs * 2), benchmark, block_bytes=block_bytes)
        assert sorted(r.doc_id for r in kept.collect()) == [6, 6, 9, 9] and kept.columns == ["doc_id", "text", "position", "keep"]
    at = {r.doc_id: r for r in leaks}
    assert (at[1].first_word, at[1].n_words, at[1].similarity) == (1, 40, 1.0)
    assert 0.8 <= at[3].similarity < 1
    assert {(r.first_word, r.n_words) for r in leaks if r.item_id == 4} == {(0, 3), (1, 3), (500, 3)}


def test_licences_by_sentences_and_order(spark):
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        'rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit '
        'persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and '
        'this permission notice shall be included in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS '
        'PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        'MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.'
    )
    rows = [
        (1, "Text.\nReleased under the MIT License.\nMore"), (2, mit), (3, ". ".join(reversed(mit.split(".\n\n")))),
        (4, "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0."), (5, None), (6, ""), (7, "the MIT licence"),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, rows)).collect()}
    assert {i: r.licenses for i, r in found.items()} == {
        1: ["MIT"], 2: ["MIT"], 3: [], 4: ["Apache-2.0", "CC-BY-NC-4.0"], 5: [], 6: [], 7: [],
    }
    assert found[3].unmatched == ["as-is", "mit-grant"]


APACHE = """Copyright 2020 Some Author

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
APACHE_ASF = """Licensed to the Apache Software Foundation (ASF) under one
or more contributor license agreements.  See the NOTICE file
distributed with this work for additional information
regarding copyright ownership.  The ASF licenses this file
to you under the Apache License, Version 2.0 (the
"License"); you may not use this file except in compliance
with the License."""
GNU = """Copyright (C) 2020  Some Author

This {thing} is free software{a} you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation{b} either version {version} of the License, or
(at your option) any later version.

This {thing} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
GPL3 = GNU.format(thing="program", a=":", kind="", b=",", version="3")
GPL2 = GNU.format(thing="program", a=";", kind="", b=";", version="2")
MIT = """MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM."""
BSD = """Copyright (c) 2020, Some Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
{0} Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.
{1} Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution."""
BSD_NAMES = """
{2} Neither the name of the University nor the names of its contributors
  may be used to endorse or promote products derived from this software
  without specific prior written permission."""
BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by Some Author."""
GRANT = """Copyright (c) 2020 Some Author

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
ISC_END = """, provided that the above
copyright notice and this permission notice appear in all copies."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GNU_TEXT = """                    GNU {kind}GENERAL PUBLIC LICENSE
                       Version {dated}

 Copyright (C) Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                     END OF TERMS AND CONDITIONS

            How to Apply These Terms to Your New {things}

    <one line to give the program's name and a brief idea of what it does.>
"""
CC_TEXT = "Creative Commons {} 4.0 International Public License\n\nBy exercising the Licensed Rights (defined below), You accept"
STARS, NUMBERS = "***", ("1.", "2.", "3.")


WORDINGS = [
    ("Apache-2.0", APACHE),
    ("Apache-2.0", APACHE_ASF),
    ("Apache-2.0", "    Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n  TERMS AND CONDITIONS"),
    ("GPL-3.0-or-later", GPL3),
    ("GPL-3.0-or-later", GPL3.replace("This program", "Some Name")),
    ("GPL-2.0-or-later", GPL2),
    ("GPL-2.0-or-later", GPL2.replace("Author\n\n", "Author\n")),
    ("GPL-2.0-only", GPL2.replace("either version 2 of the License, or\n(at your option) any later version", "version 2")),
    ("LGPL-2.1-or-later", GNU.format(thing="library", a=";", kind="Lesser ", b=";", version="2.1")),
    ("LGPL-3.0-or-later", GNU.format(thing="program", a=":", kind="Lesser ", b=",", version="3")),
    ("AGPL-3.0-or-later", GNU.format(thing="program", a=":", kind="Affero ", b=",", version="3")),
    ("GPL-3.0-only", GNU_TEXT.format(kind="", dated="3, 29 June 2007", things="Programs") + GPL3),
    ("GPL-2.0-only", GNU_TEXT.format(kind="", dated="2, June 1991", things="Programs") + GPL2),
    ("MIT", MIT),
    ("BSD-2-Clause", BSD.format(*STARS)),
    ("BSD-2-Clause", BSD.format(*NUMBERS)),
    ("BSD-3-Clause", (BSD + BSD_NAMES).format(*STARS)),
    ("BSD-3-Clause", (BSD + BSD_NAMES).format(*NUMBERS)),
    ("BSD-4-Clause", (BSD + BSD_ADVERTISING + BSD_NAMES).format("1.", "2.", "4.")),
    ("ISC", GRANT + ISC_END),
    ("0BSD", GRANT + "."),
    ("MPL-2.0", MPL),
    ("MPL-2.0", "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0. To view a copy of this license, visit the site."),
    ("CC-BY-NC-ND-4.0", CC_TEXT.format("Attribution-NonCommercial-NoDerivatives")),
    ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"),
]


def test_a_text_with_very_many_notices(spark):
    conditions = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    rows = [(1, conditions + "\n" + "Released under the MIT License.\n" * 100_000), (2, "Text. " * 200_000), (3, (conditions + "\n\n") * 50_000)]
    found = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, rows)).collect()}
    assert found[1].licenses == ["MIT"] and len(found[1].sentences) == 100_001 and found[1].unmatched == ["bsd-conditions"]
    assert found[2].sentences == [] and found[3].licenses == [] and len(found[3].unmatched) == 50_000


def test_every_licence_sentence_has_a_telling_word():
    words = licenses.telling_words(licenses.SENTENCES.values())
    assert all(any(word in sentence for word in words) for sentence in licenses.SENTENCES.values())
    assert len(words) < 8 and min(map(len, words)) > 5


def test_published_licence_wordings(spark):
    """Plain, as comments of several languages, and with the lines of each paragraph joined."""
    forms = []
    for name, text in WORDINGS:
        marked = lambda mark, lines=text.split("\n"): "\n".join(f"{mark} {x}".rstrip() for x in lines)
        forms += [(name, x) for x in (
            text, text.replace("\n", "\r\n"), "/*\n" + marked(" *") + "\n */\nint x;",
            *(marked(mark) + "\n\ncode" for mark in ("#", "//", ";;", "--")),
            "\n\n".join(" ".join(x.split()) for x in text.split("\n\n")),
        )]
    found = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, enumerate(text for _, text in forms))).collect()}
    assert len(found) == len(forms)
    assert not [(name, text, found[i]) for i, (name, text) in enumerate(forms) if (found[i].licenses, found[i].unmatched) != ([name], [])]


@pytest.mark.parametrize("same_key", [False, True])
def test_shards_fit_their_limit(spark, same_key):
    rows = [(7 if same_key and i % 3 else i, "é" * (i % 90)) for i in range(900)] + [(5000, "x" * 9000), (None, "abc"), (5001, None)]
    shards = sharding.assign_shards(frame(spark, rows), 2000).collect()
    assert len(shards) == len(rows)
    size, count = defaultdict(int), defaultdict(int)
    for r in shards:
        size[r.shard] += r.n_bytes
        count[r.shard] += 1
    assert all(size[r.shard] == r.shard_bytes for r in shards)
    assert all(size[s] <= 2000 or count[s] == 1 for s in size) and max(size.values()) == 9000
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False) if "-" not in a + b)
    assert sharding.assign_shards(frame(spark, []), 2000).count() == 0


def test_tokens_equal_those_of_the_published_encoder(spark, texts):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(rank_file, "rb") as file:
        ranks = bpe.Merges(file.read()).rank
    encoder = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    odd = ["".join(rng.choices("abeiou thé ñ🎉\n\t　'sll12", k=rng.randint(1, 300))) for _ in range(300)]
    rows = [*texts, *enumerate([*odd, "a" * 3000, "ab" * 999, "<|endoftext|>", " " * 99], 1000)]
    encoded = bpe.encode(frame(spark, rows), rank_file)
    assert encoded.columns == ["doc_id", "text", "position", "keep", "token_ids"]
    for row in bpe.decode(encoded, rank_file).collect():
        assert np.frombuffer(row.token_ids, dtype="<u4").tolist() == encoder.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
