"""Check sequence counters with gaps and non-monotonic running totals against a serial replay."""

import random

import pytest
from pyspark.sql.functions import col, isnull, lit

from mortise.operators.ledger import find_over_limit_additions
from mortise.operators.sequences import count_allocations, with_counter_values
from tests.support.frames import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_counter_values_match_serial_allocation(spark):
    rng = random.Random(1)
    counters = dict.fromkeys("ab", 10)
    events = []
    expected = []
    for seq in range(600):
        name = rng.choice("aab")
        explicit_id = rng.choice([None, None, rng.randint(-5, 2 * seq)])
        counters[name] = (
            counters[name] + 1
            if explicit_id is None
            else max(counters[name], explicit_id)
        )
        events.append((name, seq, explicit_id))
        expected.append((seq, counters[name]))
    events += [
        ("c", 600, -(2**63)),
        ("c", 601, 2**63 - 2),
        ("c", 602, None),
        ("c", 603, None),
    ]
    expected += [(600, 10), (601, 2**63 - 2), (602, 2**63 - 1), (603, None)]

    events_df = spark.createDataFrame(events, "name string, at bigint, sent bigint")
    allocations_df = count_allocations(events_df, isnull("sent"), "name", "at")
    result = with_counter_values(
        allocations_df, "id", lit(10), col("sent"), "name", "at"
    )
    assert collect_sorted_rows(result, "at", "id") == expected


def test_limit_check_on_non_monotonic_total_matches_serial_ledger(spark):
    rng = random.Random(1)
    amounts = {"a": {}, "b": {}, "roomy": {}}
    events = []
    expected = set()
    for seq in range(150):
        account = "roomy" if seq % 30 == 0 else rng.choice("aab")
        balances, amount = amounts[account], (
            1 if account == "roomy" else rng.randint(-5, 70)
        )
        if account != "roomy" and any(balances.values()) and rng.random() < 0.4:
            item = rng.choice([item for item in balances if balances[item]])
            balances[item] = rng.choice([0, 0, amount])
            events.append((account, seq, item, balances[item], False))
            continue
        events.append((account, seq, seq, amount, True))
        if (
            min(amount, *balances.values(), 0) < 0
            or sum(balances.values()) + amount > 100
        ):
            expected.add(seq)
        else:
            balances[seq] = amount

    entries_df = spark.createDataFrame(
        events, "account string, at int, item int, amount int, adds boolean"
    )

    def recompute_rejections(assumed_rejected: set[int]) -> set[int]:
        candidate_df = entries_df.withColumns(
            {"booked": ~col("item").isin(assumed_rejected), "eligible": lit(True)}
        )
        return {
            seq for (seq,) in find_over_limit_additions(candidate_df, 100).collect()
        }

    assert len(expected) > 20
    assert recompute_rejections(expected) == expected
    recomputed_from_prefix = recompute_rejections({seq for seq in expected if seq < 75})
    first_error = min(seq for seq in expected if seq >= 75)
    assert min(recomputed_from_prefix ^ expected, default=150) > first_error
