"""The conversation repair against a search over all edits, and on odd rows. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from wheelcount.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost int, edit string"  # the last two clash with names returned


def every_repair(turns, legal=re.compile(r"(s?(ua)+)?")):
    """Cost and edits of the best repair of short conversations, by trying all edits one by one."""
    best = None

    def go(at, made, cost, edits, inserted):
        nonlocal best
        if best is not None and cost > best[0]:
            return
        if at == len(turns) and legal.fullmatch(made):
            best = min(best or (cost, edits), (cost, edits))
        if inserted < len(turns) + 2:
            for role in "ua":
                if not made.endswith(role):
                    go(at, made + role, cost + 2, edits + "I", inserted + 1)
        if at < len(turns):
            initial, fault = turns[at]
            if fault in (conversations.FINE, conversations.TRUNCATED):
                more = cost + (fault == conversations.TRUNCATED)
                go(at + 1, made + initial, more, edits + "K", inserted)
                for role in "ua":
                    go(at + 1, made + role, more + 2, edits + "R", inserted)
            go(at + 1, made, cost + 3, edits + "D", inserted)

    go(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("block", [1, 2, 256])
def test_edits_equal_a_search_over_all_edits(block, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(7)
    for _ in range(250):
        turns = [(rng.choice("suuaat"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(1, 4))]
        assert conversations.cheapest_edits(turns) == every_repair(turns)[1], turns


def test_a_long_conversation_of_one_role_is_mended_in_blocks():
    edits = conversations.cheapest_edits([("u", conversations.FINE)] * 20_001)
    assert len(edits) - edits.count("I") == 20_001
    assert edits.count("R") == 10_000 and edits.count("I") == 1


def test_report_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
        (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 7, "assistant", "cut off"), (2, 8, "assistant", " \t"),
        (3, None, None, None), (3, 2, "system", "Be kind."), (3, None, "user", "Why?"),
        (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
        (4, 0, "", "Nobody."), (5, 0, "user", "Long. " * 100_000),
    ]
    df = spark.createDataFrame([(*r, 5, "x") for r in rows], SCHEMA).repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(conversations.repair_conversations(df)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # gaps, blank, duplicate, truncated, illegal, cost, audit, digest
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello there.\nassistant:Hi!"))
    assert got[2] == (3, 1, 1, 1, 2, 7, "KDKD", sha("user:One.\nassistant:cut off"))
    # The blank turn goes; the question stays and the system turn becomes its answer.
    assert got[3] == (0, 1, 0, 0, 2, 5, "DKR", sha("user:Why?\nassistant:Be kind."))
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Lost.\nassistant:Found."))
    assert got[4] == (0, 0, 0, 0, 0, 3, "D", sha(""))
    assert got[5] == (0, 0, 0, 0, 0, 2, "KI", sha("user:" + "Long. " * 100_000 + "\nassistant:"))
    assert len(got) == 6


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_conversations(empty).collect() == []
    assert conversations.repair_report(conversations.repair_conversations(empty)).collect() == []
