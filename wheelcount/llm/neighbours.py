"""Nearest neighbours by inner product, through a permutation index.

Some vectors of a bounded sample serve as pivots. A vector is represented by the order in which
the pivots are near to it, and posted in the inverted file of each pivot with the place that the
pivot has in that order. A query sums over the files how far the places lie from its own
(Spearman's footrule), and computes exact products only with the vectors that are least apart.

Every row is indexed, where it lies: a task builds the inverted files of one batch at a time,
answers all queries with it and keeps only the best so far. Vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import save_table


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    pivots: int = 160,
    share: float = 0.1,
    query_block: int = 20_000,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query, nearest first.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the exact product in double precision. A query is never its own neighbour;
    ties go to the smaller vec_id; a query with fewer than ``k`` candidates gets them all.

    ``share`` is about the part of all vectors that is compared exactly with a query; it and the
    number of ``pivots``, 256 at most, trade time for recall. How far apart an order may lie for
    that is measured for each query on the sample that the pivots come from (8 rows for each
    pivot), so it doesn't matter how the rows are laid out. Queries are sent to all tasks in
    blocks of ``query_block`` rows.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows
    with a null vec_id or of another length than the pivots. Repeated rows can each be found.
    """
    index, asked = _usable(vectors), _usable(queries)
    count, longest, size = index.agg(
        F.count("*"), F.max("norm"), F.expr("mode(size(embedding), true)")
    ).first()
    schema = "query_id long, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index, asked = (df.where(F.size("embedding") == size) for df in (index, asked))
    # A repeatable sample of bounded size.
    sample = index.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * pivots).select("embedding").collect()
    sample = np.array([r.embedding for r in sample], dtype=np.float64)
    orders = vectors.sparkSession.sparkContext.broadcast(_Orders(sample, pivots, longest))
    part = max(share, 8 * k / count)
    asked = save_table(
        asked.select("vec_id", "embedding").mapInArrow(
            _limits(orders, sample, part), "vec_id long, embedding array<double>, limit long"
        ),
        "queries",
    )
    blocks, found = asked.count() // query_block + 1, []
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        search = vectors.sparkSession.sparkContext.broadcast(_Search(mine, k))
        found.append(index.select("vec_id", "embedding").mapInArrow(_answers(orders, search), schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    """The rows that take part, with their length as a vector."""
    vector = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding"), norm.alias("norm"))
    return rows.where("vec_id is not null and norm > 0 and norm < double('Infinity')")  # null and NaN fail both


class _Orders:
    """The pivots, and the orders of vectors by them."""

    def __init__(self, sample: np.ndarray, pivots: int, longest: float) -> None:
        self.longest = longest
        level = self.level(sample) / longest
        likeness = level @ level.T
        chosen: list[int] = []
        spare = np.ones(len(level), dtype=bool)
        for i in range(len(level)):  # near copies of a pivot would say the same again
            if spare[i] and len(chosen) < pivots:
                chosen.append(i)
                spare &= likeness[i] < 0.9
        self.pivots = level[chosen]

    def level(self, vectors: np.ndarray) -> np.ndarray:
        """Make vectors equally long by one more component; the largest product is then the smallest angle."""
        return np.c_[vectors, np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))]

    def places(self, level: np.ndarray) -> np.ndarray:
        """For each pivot, the place it has in the order of every vector."""
        order = np.argsort(-(level @ self.pivots.T), axis=1, kind="stable")
        places = np.empty(order.shape, dtype=np.uint8)
        np.put_along_axis(places, order, np.arange(len(self.pivots), dtype=np.uint8)[None], axis=1)
        return np.ascontiguousarray(places.T)

    def post(self, vectors: np.ndarray) -> np.ndarray:
        """The inverted files, one for each pivot."""
        return self.places(self.level(vectors))

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return self.places(np.c_[vectors, np.zeros(len(vectors))]).T

    @staticmethod
    def apart(orders: np.ndarray, files: np.ndarray) -> Iterator[np.ndarray]:
        """For each query's order, the footrule distance of every posted vector."""
        more, less = np.empty_like(files), np.empty_like(files)
        for own in orders[:, :, None]:
            np.maximum(files, own, out=more)
            np.minimum(files, own, out=less)
            more -= less
            yield more.sum(axis=0, dtype=np.uint16)  # at most half the square of 256


def _limits(orders, sample: np.ndarray, part: float) -> Callable:
    """Adds the distance within which a ``part`` of the sample lies from each query."""

    def limited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by, files = orders.value, None
        for batch in batches:
            files = by.post(sample) if files is None else files
            own = by.of_queries(_matrix(batch.column(1), sample.shape[1]))
            nth = min(len(sample), int(part * len(sample)) + 1) - 1
            limit = [int(np.partition(apart, nth)[nth]) for apart in by.apart(own, files)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(limit, pa.int64())], names=["vec_id", "embedding", "limit"]
            )

    return limited


class _Search:
    """A block of queries, and the search of a batch of vectors for them."""

    def __init__(self, queries: pa.Table, k: int) -> None:
        self.k = k
        self.ids, self.limits = (queries.column(c).to_numpy() for c in ("vec_id", "limit"))
        width = len(queries.column("embedding")[0]) if len(queries) else 1
        self.vectors = _matrix(queries.column("embedding").combine_chunks(), width)

    def best(self, orders: _Orders, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vec_id and score of each query's ``k`` nearest among the vectors."""
        order = np.lexsort((ids, *vectors.T))
        same = np.r_[False, (vectors[order[1:]] == vectors[order[:-1]]).all(axis=1)]
        place = np.arange(len(order))
        copies_before = place - np.maximum.accumulate(np.where(same, 0, place))
        order = order[copies_before <= self.k]  # the others can't be among the nearest of any query
        ids, vectors = ids[order], vectors[order]
        files = orders.post(vectors)
        queries, rows, scores = [], [], []
        for q, apart in enumerate(orders.apart(orders.of_queries(self.vectors), files)):
            near = np.flatnonzero((apart <= self.limits[q]) & (ids != self.ids[q]))
            score = (vectors[near] * self.vectors[q]).sum(axis=1)  # row by row, so equal vectors score the same
            top = np.lexsort((ids[near], -score))[: self.k]
            queries.append(np.full(len(top), q))
            rows.append(ids[near[top]])
            scores.append(score[top])
        return np.concatenate(queries), np.concatenate(rows), np.concatenate(scores)


def _answers(orders, search) -> Callable:
    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        job = search.value
        best = tuple(np.zeros(0, dtype=kind) for kind in (np.int64, np.int64, np.float64))
        for batch in batches:
            if batch.num_rows and len(job.ids):
                new = job.best(orders.value, batch.column(0).to_numpy(), _matrix(batch.column(1), job.vectors.shape[1]))
                query, row, score = (np.concatenate(both) for both in zip(best, new, strict=True))
                order = np.lexsort((row, -score, query))
                start = np.searchsorted(query[order], query[order])
                order = order[np.arange(len(order)) - start < job.k]
                best = query[order], row[order], score[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(job.ids[best[0]], pa.int64()), pa.array(best[1]), pa.array(best[2])],
            names=["query_id", "vec_id", "score"],
        )

    return answered


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
