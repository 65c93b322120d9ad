"""Token alignment against a plain version with the published tokenizers, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wheelcount.llm import alignment

SCHEMA = "doc_id long, text string, pairs string, best int"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def files():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, files):
    """Every figure by comparing all token spans, straight from the published tokenizers."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    results, documents = [], Counter()
    for text in texts:
        groups, links, spans = [], [], [[], []]
        if text:
            whole = f" {text}".encode()
            encoded = a.encode(f" {text}", add_special_tokens=False)
            sizes = [len(t) for t in encoded.tokens]  # one letter stands for each byte
            pieces = b.encode(text)
            made = [bytes((int(b.id_to_piece(i)[3:5], 16),)) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
            if b"".join(made) == whole:
                for side, ids, lengths in ((0, encoded.ids, sizes), (1, pieces, map(len, made))):
                    at = 0
                    for i, n in zip(ids, lengths, strict=True):
                        spans[side].append((i, at, at + n))
                        at += n
                cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
                for low, high in zip([0, *cuts], cuts, strict=False):
                    inside = [[s for s in side if low <= s[1] and s[2] <= high] for side in spans]
                    groups.append("|".join(",".join(str(i) for i, _, _ in side) for side in inside))
                    links += [(i, j) for i, s, e in inside[0] for j, t, f in inside[1] if s < f and t < e]
        documents.update(set(links))
        results.append((len(spans[0]) if links else 0, len(spans[1]) if links else 0, groups, links))
    best = {}
    for (i, _), n in documents.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (n_a, n_b, len(groups), len(links), sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links), ";".join(groups))
        for n_a, n_b, groups, links in results
    ]


def test_alignment_equals_a_comparison_of_all_spans(spark, files, monkeypatch):
    rng = random.Random(4)
    words = ["the", "straße", "naïve", "tokenisation", "日本語", "🙂", "x1", "I'm", "éèê", "\n", "  ", "Haanth.", "<|endoftext|>", "</s>"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "", "\n"]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "▁", "a", texts[0], texts[0], "ab" * 3000, "\x00 \x7f", "ﬁ ligature"]
    monkeypatch.setattr(alignment, "SENT", 100)  # several blocks of counts
    df = spark.createDataFrame([(i, t, "p", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = alignment.rate_links(alignment.align_tokens(df, *files)).orderBy("doc_id").collect()
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert [r.doc_id for r in got] == list(range(len(texts)))
    for row, expected, text in zip(got, plain_alignment(texts, files), texts, strict=True):
        assert tuple(row[c] for c in columns) == expected, text


def test_gallop_finds_what_a_binary_search_finds():
    rng = np.random.default_rng(1)
    for n, m in ((0, 5), (1, 1), (40, 3000), (3000, 3100), (5000, 5000)):
        short, long = np.unique(rng.integers(0, 9000, n)), np.unique(rng.integers(0, 9000, m))
        assert (alignment.gallop(short, long) == np.searchsorted(long, short)).all()


def test_no_documents(spark, files):
    empty = spark.createDataFrame([], SCHEMA)
    assert alignment.rate_links(alignment.align_tokens(empty, *files)).collect() == []
