"""Groups of sites whose traffic spreads alike over the hours of the week.

A site's profile is the share of its traffic in each of the 168 hours of the week, so it tells
commuting from leisure whatever the site's size. Sites are grouped by Lloyd's method. Each pass
is one job over all profiles, whose tasks return only a sum per group; every group keeps a
member, and the passes end once no site is clearly nearer to another group's centre.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelcount.session import cut_lineage

HOURS_OF_WEEK = 7 * 24
#: A site may be this much nearer to another group's centre, as a share of the distance.
SLACK = 0.01


def usage_profiles(hourly: DataFrame) -> DataFrame:
    """``site_id, profile``: the share of a site's traffic in each hour of the week, Monday midnight first.

    Sites without traffic are left out.
    """
    cells = hourly.groupBy("site_id", (F.col("weekday") * 24 + F.col("hour")).alias("cell")).agg(F.sum("total").alias("total"))
    sites = cells.groupBy("site_id").agg(
        F.sum("total").alias("whole"), F.map_from_entries(F.collect_list(F.struct("cell", "total"))).alias("cells")
    )
    share = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_OF_WEEK - 1)),
        lambda cell: F.coalesce(F.try_element_at(F.col("cells"), cell), F.lit(0)) / F.col("whole"),
    )
    return sites.where("whole > 0").select("site_id", share.alias("profile"))


def site_usage_groups(hourly: DataFrame, k: int = 4, passes: int = 100) -> DataFrame:
    """``site_id, usage_group, distance``: the group of each site and the distance to the group's centre.

    There are ``k`` groups, numbered from 0, or one for each different profile if those are fewer.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    profiles = cut_lineage(usage_profiles(hourly), hourly.sparkSession)
    centres = _seeds(profiles, k)
    if not len(centres):
        return profiles.select("site_id", F.lit(0).alias("usage_group"), F.lit(0.0).alias("distance"))
    assigned = centres
    for _ in range(passes):
        sums, farthest, _ = _pass(profiles, assigned, assigned)
        filled = sums[:, -1] > 0
        means = np.where(filled[:, None], sums[:, :-1] / np.maximum(sums[:, -1:], 1), assigned)
        if not filled.all():  # an empty group starts anew at the site that fits its own worst
            means[np.flatnonzero(~filled)[0]] = farthest
            assigned = means
            continue
        _, _, misplaced = _pass(profiles, assigned, means)
        if not misplaced:
            break
        assigned = means
    else:
        raise RuntimeError(f"the groups still changed after {passes} passes")
    return profiles.mapInArrow(_members(assigned, means), "site_id long, usage_group int, distance double")


def _distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((profiles - centre) ** 2).sum(axis=1)) for centre in centres], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64).reshape(-1, HOURS_OF_WEEK)


def _pass(profiles: DataFrame, assigned: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums and sizes of the groups nearest to ``assigned``, the profile worst off, and how many sites
    are clearly nearer to one of ``centres`` than to that of their group."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, worst, farthest, misplaced = np.zeros((len(centres), HOURS_OF_WEEK + 1)), -1.0, [], 0
        for batch in batches:
            rows = _matrix(batch.column("profile"))
            if not len(rows):
                continue
            near = _distances(rows, assigned)
            group = near.argmin(axis=1)
            np.add.at(sums, group, np.c_[rows, np.ones(len(rows))])
            own = near[np.arange(len(rows)), group]
            if own.max() > worst:
                worst, farthest = float(own.max()), rows[own.argmax()].tolist()
            now = _distances(rows, centres)
            misplaced += int((now[np.arange(len(rows)), group] > (1 + SLACK / 2) * now.min(axis=1) + 1e-12).sum())
        yield pa.RecordBatch.from_pydict(
            {"sums": [sums.ravel().tolist()], "worst": [worst], "farthest": pa.array([farthest], pa.list_(pa.float64())), "misplaced": [misplaced]}
        )

    tasks = profiles.mapInArrow(summed, "sums array<double>, worst double, farthest array<double>, misplaced long").collect()
    if not tasks:
        return np.zeros((len(centres), HOURS_OF_WEEK + 1)), np.zeros(0), 0
    sums = sum(np.array(task.sums) for task in tasks).reshape(len(centres), -1)
    worst = max(tasks, key=lambda task: (task.worst, task.farthest))
    return sums, np.array(worst.farthest), sum(task.misplaced for task in tasks)


def _seeds(profiles: DataFrame, k: int) -> np.ndarray:
    """Up to ``k`` different profiles, each the farthest from those before it, the first from an even spread."""
    centres = np.full((1, HOURS_OF_WEEK), 1 / HOURS_OF_WEEK)
    seeds = np.zeros((0, HOURS_OF_WEEK))
    while len(seeds) < k:
        _, farthest, _ = _pass(profiles, centres, centres)
        if not len(farthest) or (len(seeds) and not _distances(farthest[None], seeds).min()):
            break
        centres = seeds = np.r_[seeds, farthest[None]]
    return seeds


def _members(assigned: np.ndarray, centres: np.ndarray) -> Callable:
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("profile"))
            group = _distances(rows, assigned).argmin(axis=1) if len(rows) else np.zeros(0, dtype=np.int64)
            distance = np.sqrt(((rows - centres[group]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("site_id"), pa.array(group.astype(np.int32)), pa.array(distance)], names=["site_id", "usage_group", "distance"]
            )

    return members
