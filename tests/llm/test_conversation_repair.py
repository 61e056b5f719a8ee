"""All chat turns here are made up for the tests."""

import random
from itertools import product

import pytest

from ridegauge.llm import audit_trails
from ridegauge.llm.audit_trails import Trail
from ridegauge.llm.conversation_repair import (
    ROWS_PER_PART,
    EditCosts,
    repair_conversations,
    summarize_repairs,
)
from tests.llm.plain_repair import reference_summary

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "user", "assistant", "assistant", "system", "agent", "tool", "", None]
TEXTS = [
    None,
    " \n",
    "Again.",
    "Again.",
    *(f"Line {n}{end}" for n in range(9) for end in ".?,"),
]


def make_turns_df(spark, conversations: dict):
    rows = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def generate_conversation(length: int, seed: object) -> list[tuple]:
    rng = random.Random(str(seed))
    turns = (rng.choice([i] * 8 + [i - 1, i + 2, None]) for i in range(length))
    return [(turn, rng.choice(ROLES), rng.choice(TEXTS)) for turn in turns]


def collect_summaries(parts_df) -> dict:
    return {row.conv_id: row[1:] for row in summarize_repairs(parts_df).collect()}


def test_repairs_match_hand_computed_results(spark):
    conversations = {
        1: [
            (0, "system", "Be brief."),
            (1, "user", "Hi?"),
            (2, "assistant", "Hello! \n"),
        ],
        2: [(0, "user", "Hi?"), (1, "user", "Hello."), (5, "user", "And")],
        3: [(0, "user", "Hi?"), (0, "user", "Hi?"), (1, "assistant", "\t")],
        4: [(0, "system", "Be brief.")],
        5: [(0, "assistant", "Hello.")],
    }
    repaired_df = repair_conversations(make_turns_df(spark, conversations))
    actual = {row.conv_id: row for row in repaired_df.collect()}
    assert {conv_id: row[2:9] for conv_id, row in actual.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 0, 1, 2, 7, "KRD"),
        3: (0, 1, 1, 0, 1, 11, "KDDI"),
        4: (0, 0, 0, 0, 0, 4, "D"),
        5: (0, 0, 0, 0, 0, 3, "IK"),
    }
    assert actual[2].turns == [("user", "Hi?"), ("assistant", "Hello.")]
    assert (
        actual[5].turns == [("user", ""), ("assistant", "Hello.")]
        and actual[4].turns == []
    )

    high_delete_cost_df = repair_conversations(
        make_turns_df(spark, {4: conversations[4]}), EditCosts(delete=9)
    )
    assert high_delete_cost_df.first().audit == "IR"


def test_audits_match_exhaustive_search(spark):
    conversations = {
        conv_id: generate_conversation(1 + conv_id % 6, conv_id)
        for conv_id in range(400)
    }
    assert collect_summaries(
        repair_conversations(make_turns_df(spark, conversations))
    ) == {
        conv_id: reference_summary(rows, exhaustive=True)
        for conv_id, rows in conversations.items()
    }


@pytest.mark.parametrize("rows_per_part", [1, 7, 10_000])
def test_long_conversation_repairs_are_independent_of_part_size(spark, rows_per_part):
    conversations = {
        conv_id: generate_conversation(3 * conv_id + 1, conv_id)
        for conv_id in range(25)
    }
    conversations[None] = generate_conversation(30, "no id")
    conversations[100] = [(None, "user", "The same.")] * 200
    conversations[101] = [(turn, "user", f"Tie {turn}.") for turn in range(301)]
    session = spark.newSession()
    session.conf.set(ROWS_PER_PART.setting, rows_per_part)
    parts_df = repair_conversations(make_turns_df(session, conversations))
    assert collect_summaries(parts_df) == {
        key: reference_summary(rows) for key, rows in conversations.items()
    }
    assert (
        max(len(row.audit.replace("I", "")) for row in parts_df.collect())
        <= rows_per_part
    )


@pytest.mark.parametrize("modulus", [2**61 - 1, 3, 1])
def test_trail_order_matches_edit_order_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audit_trails, "_MODULUS", modulus)
    rng, trails = random.Random(1), [Trail()]
    for _ in range(150):
        trails.append(Trail(rng.choice(trails[-6:]), rng.randrange(3)))
    assert all((a < b) == (a.edits() < b.edits()) for a, b in product(trails, repeat=2))


def test_long_trails_are_compared_without_materializing_edits(monkeypatch):
    common_prefix = Trail()
    for _ in range(1000):
        common_prefix = Trail(common_prefix, 1)
    low = Trail(common_prefix, 0)
    high = Trail(common_prefix, 2)
    for _ in range(777):
        low = Trail(Trail(low, 3), 3)
        high = Trail(high, 0)
    monkeypatch.delattr(Trail, "edits")
    assert low < high and not high < low


def test_handles_empty_input_extra_columns_and_extreme_values(spark):
    empty_df = repair_conversations(make_turns_df(spark, {}))
    assert empty_df.collect() == summarize_repairs(empty_df).collect() == []
    assert summarize_repairs(empty_df, spark.range(7, 8).toDF("conv_id")).collect() == [
        (7, *reference_summary([]))
    ]

    rows = [(-(2**62), "user", "é🙂 " * 500_000 + "?"), (2**61, "assistant", "\0.")]
    conflicting_cols = [
        f"1 AS `{name}`" for name in "part count cost audit origin content a.b".split()
    ]
    turns_df = make_turns_df(spark, {2**63 - 1: rows}).selectExpr(
        "*", *conflicting_cols
    )
    assert collect_summaries(repair_conversations(turns_df)) == {
        2**63 - 1: reference_summary(rows)
    }
