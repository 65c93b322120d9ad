"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Equal fingerprints are merged first, so a group of copies is one row from then on. To find
fingerprints within a few bits, each is cut into segments. Two that differ in few bits
differ in even fewer in some segment, so looking up the small Hamming ball around every
segment value in the table of that segment finds each close pair. Whole distances are then
checked, and links are followed by distributed connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import save_table, words_of
from .components import connected_components


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group of near duplicates of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links, itself included.

    A text without words has fingerprint zero and links like any other. Repeated rows are
    each returned. A row with a null doc_id gets the group of the documents with its very
    fingerprint, or null if there is none; it links no others.
    """
    marked = save_table(fingerprints(docs, shingle), "fingerprints")
    nodes = save_table(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "fingerprints"
    )
    groups = connected_components(close_fingerprints(nodes, max_bits).select("one", "other"))
    labels = (
        nodes.join(groups, "node", "left")
        .select(F.col("fingerprint").alias("mark"), F.coalesce("component", "node").alias("component_id"))
    )
    joined = marked.join(labels, F.col("fingerprint") == F.col("mark"), "left")
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def close_fingerprints(nodes: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs (``one``, ``other``) of nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``nodes`` has a ``fingerprint`` (64 bits in a long), each once, and a ``node`` to name it by.
    A pair comes once for each segment that finds it. More segments mean fewer lookups for a
    fingerprint and more candidates for each; two, the least, suit thousands to many billions.
    """
    edges = [64 * i // segments for i in range(segments + 1)]
    parts = F.array(*(
        F.struct(
            F.lit(i).alias("segment"),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
        )
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ))
    table = nodes.select(F.col("node").alias("other"), F.col("fingerprint").alias("mark"), F.inline(parts))
    width = max(high - low for low, high in zip(edges, edges[1:], strict=False))
    flips = [sum(1 << b for b in bits) for n in range(max_bits // segments + 1) for bits in combinations(range(width), n)]
    # Of two values that differ by a flip, only the one whose lowest flipped bit is 0 looks the other up.
    ball = F.filter(F.array(*map(F.lit, (int(x) for x in flips))), lambda x: (F.col("value").bitwiseAND(x).bitwiseAND(-x)) == 0)
    probes = table.select(
        F.col("other").alias("one"), F.col("mark").alias("own_mark"), "segment", "value", F.explode(ball).alias("flip")
    ).select("one", "own_mark", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "flip")
    return (
        probes.join(table, ["segment", "value"])
        .where(F.bit_count(F.col("own_mark").bitwiseXOR(F.col("mark"))) <= max_bits)
        .where("flip <> 0 or one < other")
        .select("one", "other")
    )


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``fingerprint`` of each whole text, as a long.

    A bit is 1 if it is set in over half of the XXH64 hashes (seed 42) of the text's word
    shingles, repeats included. A text of fewer words is one shingle; one without any is zero.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _marks(shingle), "doc_id long, fingerprint long"
    )


def _marks(shingle: int) -> Callable:
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [majority_bits(shingle_hashes(words_of(text.as_py()), shingle)) for text in batch.column(1)]
            marks = np.array(marks, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], names=["doc_id", "fingerprint"])

    return marked


def shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``shingle`` words, joined by a space."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.r_[0, ends[:-1]].tolist()
    last = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    return np.array([digest(line[a:b], 42) for a, b in zip(starts, last, strict=False)], dtype=np.uint64)


def majority_bits(hashes: np.ndarray, step: int = 1 << 16) -> int:
    """The bits that are set in over half of the hashes."""
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), step):  # bounds the memory for a very long text
        piece = hashes[at : at + step].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])
