"""Tests for conversation repair. All turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size
from mortise.llm.conversations import (
    agenda,
    repair,
    repair_conversations,
    repair_report,
)
from tests.llm import plain_repair
from tests.support.frames import collect_sorted_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = [*["user", "assistant"] * 4, "system", "tool", "User", "", None]
TEXTS = [
    None,
    "",
    " \t\x0b",
    "\xa0",
    "Again.",
    "Again.",
    "Really?\n",
    "cut off",
    "a:b.\nc!",
]


def random_turns(conv_id: int, count: int) -> list[tuple]:
    rng = random.Random(conv_id)
    return [
        (
            conv_id,
            rng.choice([*[2 * turn] * 8, 0, None]),
            rng.choice(ROLES),
            rng.choice(
                [rng.choice(TEXTS), f"Turn {turn}.", f"Turn {turn}!", f"{turn}"]
            ),
        )
        for turn in range(count)
    ]


def expected_report(rows: list[tuple]) -> list[tuple]:
    conv_ids = sorted({row[0] for row in rows})
    return [
        (n, *plain_repair.build_report([row[1:] for row in rows if row[0] == n]))
        for n in conv_ids
    ]


def test_agenda_search_finds_optimal_edit_sequence():
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}

    def make_message(index: int, code: str) -> tuple[str, str]:
        if code == agenda.UNUSABLE:
            return "user", ""
        return roles[code.lower()], f"{index}" + "." * code.islower()

    short_cases = [
        codes for length in range(3) for codes in product("suaoSUAO-", repeat=length)
    ]
    longer_cases = random.Random(1).sample(list(product("suaoSUAO-", repeat=3)), 12)
    for codes in short_cases + longer_cases:
        messages = [make_message(*indexed_code) for indexed_code in enumerate(codes)]
        expected = plain_repair.repair_by_brute_force(messages)
        (path,) = agenda.ways_through_rows("".join(codes) + agenda.END, from_start=True)
        assert (path.cost, path.audit) == expected[:2]
        assert plain_repair.repair_by_dynamic_programming(messages) == expected


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello"),
        (1, 1, "assistant", "Hello"),
        (1, 4, "user", "Why?"),
        (1, 5, "user", "Because."),
    ]
    repaired_df = repair_conversations(spark.createDataFrame(turns, SCHEMA))
    assert [tuple(message) for message in repaired_df.first().messages] == [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("assistant", "Because."),
    ]
    # Inserting a turn to keep the greeting (KIKDKR) costs the same but loses the lexical tie-break.
    assert collect_sorted_rows(repair_report(repaired_df))[0][:8] == (
        1,
        2,
        0,
        1,
        1,
        3,
        8,
        "KDDKR",
    )


def test_matches_reference_with_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        row for conv_id in range(150) for row in random_turns(conv_id, 1 + conv_id % 9)
    ]
    rows += [
        *rows[:20],
        (150, 0, "user", "long " * 400_000 + "."),
        (150, 1, "user", "Yes."),
    ]
    turns_df = spark.createDataFrame([*rows, (None, 0, "user", "Whose?")], SCHEMA)
    turns_df = turns_df.withColumns(
        dict.fromkeys(["id", "part", "digest", "cost"], lit("other"))
    )
    assert collect_sorted_rows(
        repair_report(repair_conversations(turns_df))
    ) == expected_report(rows)


@pytest.mark.usefixtures("many_tasks")
def test_splitting_long_conversations_does_not_change_repair(spark, monkeypatch):
    monkeypatch.setattr(repair, "SPANS_PER_AGENDA", 10)
    rows = [*random_turns(1, 300), *random_turns(2, 25), *random_turns(3, 2)]
    rows += [(4, 7, "user", "The same.")] * 40
    repaired_df = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), part_bytes=5000
    )
    assert repaired_df.agg(F.max(size("turns"))).first()[0] <= 5
    assert collect_sorted_rows(repair_report(repaired_df)) == expected_report(rows)


def test_empty_input_returns_no_rows(spark):
    assert repair_report(
        repair_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
