"""Removal of repeated passages against a count of all strings, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from wheelcount.llm import repeats

SCHEMA = "doc_id long, text string, row string, anchor int"  # the last two clash with names used inside


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    results = []
    for d in data:
        gone = np.zeros(len(d) + 2, dtype=bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        spans = int((gone[1:] & ~gone[:-1]).sum())
        results.append((len(d), int(gone.sum()), spans, bytes(b for b, g in zip(d, gone[1:-1], strict=True) if not g)))
    return results


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages of about the least length, with different surroundings."""
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choices("abcdé fg\n", k=n))
    shared = [prose(n) for n in (60, 99, 100, 101, 140, 400)]
    found = [prose(rng.randint(0, 150)) + rng.choice(shared) + prose(rng.randint(0, 150)) for _ in range(80)]
    long = prose(5000)
    found += [found[0]] * 5 + [None, "", "x" * 99, "x" * 100, "y" * 101, "z" * 700, "z" * 300, "ab" * 200, "\x00" * 130, long]
    found += [long[:2000] + "!" + long[2001:], long[1000:1200], shared[-1] * 2]
    return found


@pytest.mark.parametrize("crowded, piece", [(4000, 1 << 21), (3, 700)])
def test_removal_equals_a_count_of_all_strings(spark, texts, monkeypatch, crowded, piece):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "PIECE", piece)
    df = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = repeats.remove_repeats(df, 100).orderBy("doc_id").collect()
    for row, expected in zip(got, plain_removal(texts, 100), strict=True):
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected, row.doc_id


def test_matching_statistics_equal_a_search_for_each_position():
    rng = np.random.default_rng(2)
    for letters, size in ((1, 30), (2, 300), (4, 500), (255, 200)):
        text = rng.integers(1, letters + 1, size).astype(np.uint8)
        data = text.tobytes()
        index = repeats.RunLengthIndex(text)
        assert index.lengths.sum() == size
        for i, longest in enumerate(index.matching_statistics().tolist()):
            again = lambda n: data.find(data[i : i + n]) != i or data.find(data[i : i + n], i + 1) >= 0
            assert (longest == 0 or again(longest)) and (i + longest == size or not again(longest + 1))


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
