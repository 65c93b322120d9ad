"""Mend the turn structure of conversations with the cheapest edits.

A mended conversation has at most one opening system turn and then pairs of a user and an
assistant turn, or no turn at all. Every edit has a cost. How far a conversation is mended,
and in which state that leaves it, is an item; an edit leads from one item to the next. As in
Knuth's generalisation of Dijkstra's algorithm, items wait in an agenda and the lightest goes
first, so the first whole derivation that comes up is the cheapest.

A task streams each conversation twice in turn order: first roles and faults, a few bytes a
turn, to find the edits, then the texts, which pass through one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from .common import BLANKS

EDITS = {"K": "Keep", "R": "Rerole", "D": "Delete", "I": "Insert"}
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
FINE, BLANK, TRUNCATED, DUPLICATE = range(4)
FAULTS = (None, "blank", "truncated", "duplicate")
#: The state after a turn: by the state before it and the initial of the turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Turns after which the agenda keeps only the lightest way to each state and starts anew.
BLOCK = 256

EDIT_COLUMNS = "turn long, old_role string, fault string, edit string, cost int, role string, text string"
REPORT_COLUMNS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that mend every conversation: one row for each, in order within its conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns
    go in order of ``turn``, null first, then of role and a digest of the text. Edits keep a
    turn (cost 0), give it the role that fits (2), delete it (3) or insert one without text (2).
    Blank and repeated turns must go; one that ends in the middle of a sentence costs 1 more if
    it stays. Of equally cheap ways, the one whose edits' initials sort first is taken.

    Returns ``conv_id``, ``turn``, ``old_role`` and ``fault`` (blank, duplicate or truncated) of the
    edited turn, null for an inserted one, then ``edit``, its ``cost``, and the new ``role`` and
    ``text``, null for a deleted turn. A null role or text counts as one space. Turns with a null
    ``conv_id`` form one conversation. No turns: no rows.
    """
    text = F.coalesce("text", F.lit(" "))
    seen = F.rtrim(text, F.lit(BLANKS))
    kind = F.when(seen == "", BLANK).when(F.right(seen, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    marked = turns.select(
        "conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("again"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.md5(text).alias("digest"), kind.alias("kind"), text.alias("text"),
    )
    ordered = (
        marked.withColumn("text", F.when(F.col("again"), F.col("text")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "again", "turn", "role", "digest")
    )
    return _streamed(ordered, _edits, EDIT_COLUMNS)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` returned edits of.

    ``gaps`` (turn numbers missing between the first and the last), the number of turns by fault,
    ``illegal`` (neighbours whose roles can't follow each other, before the repair), the ``cost``
    and initials (``audit``) of the edits, and the SHA-256 of the mended turns, each written as
    ``role:text``, joined by line breaks. ``edits`` must come straight from the repair, as the
    digest is taken while its rows stream by.
    """
    return _streamed(edits, _reports, REPORT_COLUMNS)


def cheapest_edits(turns: list[tuple[str, int]]) -> str:
    """Initials of the cheapest edits for turns given as initial of the role and fault."""
    # State: cost, place among the entries in order of their edits, and the edits so far, linked.
    entries = {START: (0, 0, None)}
    for start in range(0, len(turns), BLOCK):
        block = turns[start : start + BLOCK]
        found = _lightest(block, entries, start + BLOCK >= len(turns))
        order = sorted(found, key=lambda state: found[state][1:])
        entries = {
            state: (found[state][0], place, (entries[found[state][3]][2], found[state][2])) for place, state in enumerate(order)
        }
    parts, link = [], next(iter(entries.values()))[2]
    while link:
        link, edits = link
        parts.append(edits)
    return "".join(reversed(parts))


def _lightest(block: list[tuple[str, int]], entries: dict, last: bool) -> dict:
    """The lightest way through a block to each state, or only to a finished conversation if it is the last.

    Ways are compared by cost and then by their edits. Every edit adds to both, so an item is
    final once it leaves the agenda. Of ways that have dealt with the same turns at the same
    cost, none begins with all edits of another, so adding the same edits to both keeps
    their order. Turns inserted at the end of a block are left to the next, for the same reason.
    """
    agenda = sorted((cost, place, "", 0, state, state) for state, (cost, place, _) in entries.items())
    final, found = set(), {}
    while agenda:
        cost, place, edits, at, state, entry = heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(block):
            if not last:
                found[state] = cost, place, edits, entry
                continue
            if state in (START, ASSISTANT):
                return {state: (cost, place, edits, entry)}
        filled = ASSISTANT if state == USER else USER
        heappush(agenda, (cost + COST["I"], place, edits + "I", at, filled, entry))
        if at == len(block):
            continue
        initial, fault = block[at]
        heappush(agenda, (cost + COST["D"], place, edits + "D", at + 1, state, entry))
        if fault in (FINE, TRUNCATED):
            more = cost + (fault == TRUNCATED)
            heappush(agenda, (more + COST["R"], place, edits + "R", at + 1, filled, entry))
            if (state, initial) in AFTER:
                heappush(agenda, (more, place, edits + "K", at + 1, AFTER[state, initial], entry))
    return found


def _streamed(df: DataFrame, function: Callable, columns: str, count: int = 10_000, size: int = 16_000_000) -> DataFrame:
    """Pass the rows of every partition through a generator; texts, the last column, bound the batches."""
    schema = StructType([StructField("conv_id", df.schema["conv_id"].dataType), *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = function(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        while held := list(islice(rows, 1)):
            length = 0
            for row in islice(rows, count - 1):
                held.append(row)
                length += len(row[-1] or "")
                if length >= size:
                    break
            columns = zip(zip(*held, strict=True), arrow.types, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=arrow)

    return df.mapInArrow(passed, schema)


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    turns: list[tuple[str, int]] = []
    for (conv_id, again), group in groupby(rows, key=itemgetter(0, 1)):
        if not again:
            turns, met = [], set()
            for _, _, _, role, digest, kind, _ in group:
                turns.append((role[:1], DUPLICATE if kind != BLANK and (role, digest) in met else kind))
                met.add((role, digest))
            continue
        state, faults = START, iter(turns)
        for edit in cheapest_edits(turns):
            next_state = ASSISTANT if state == USER else USER
            fitting = "assistant" if state == USER else "user"
            if edit == "I":
                state = next_state
                yield conv_id, None, None, None, EDITS[edit], COST[edit], fitting, ""
                continue
            (initial, fault), (_, _, turn, role, _, _, text) = next(faults), next(group)
            known = conv_id, turn, role, FAULTS[fault], EDITS[edit]
            if edit == "D":
                yield *known, COST[edit], None, None
                continue
            state = next_state if edit == "R" else AFTER[state, initial]
            yield *known, COST[edit] + (fault == TRUNCATED), fitting if edit == "R" else role, text


def _reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, group in groupby(rows, key=itemgetter(0)):
        counts = dict.fromkeys(FAULTS, 0)
        first = last = before = None
        distinct = illegal = cost = 0
        audit, digest, between = [], hashlib.sha256(), b""
        for _, turn, old_role, fault, edit, price, role, text in group:
            audit.append(edit[0])
            cost += price
            if role is not None:
                digest.update(between + f"{role}:{text}".encode("utf-8", "replace"))
                between = b"\n"
            if old_role is None:  # inserted
                continue
            counts[fault] += 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None:
                distinct += turn != last
                first, last = turn if first is None else first, turn
        gaps = 0 if first is None else last - first + 1 - distinct
        faults = counts["blank"], counts["duplicate"], counts["truncated"]
        yield conv_id, gaps, *faults, illegal, cost, "".join(audit), digest.hexdigest()
