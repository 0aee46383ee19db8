"""Shard assignment is balanced, stable when shards are added, and uses no Python UDFs."""

import hashlib
import re
from collections import Counter
from itertools import cycle, islice

import pytest
import xxhash
from mortise.llm.sharding import (
    assign_shards,
    assign_slots,
    make_shard_names,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.frames import get_physical_plan, collect_sorted_rows


def hash_slot(key: object, table_size: int) -> int:
    unsigned = xxhash.xxh64_intdigest(str(key).encode(), seed=42)
    return (unsigned - 2**64 * (unsigned >> 63)) % table_size


def test_slots_are_distributed_by_weight_regardless_of_shard_order():
    names = make_shard_names(10)
    assert set(Counter(assign_slots(names, 1009)).values()) == {100, 101}
    assert assign_slots(names[::-1], 1009) == assign_slots(names, 1009)
    assert Counter(assign_slots({"a": 1, "b": 3}, 401)) == {"a": 100, "b": 301}


def test_adding_a_shard_rebalances_with_minimal_reassignment():
    before, after = (assign_slots(make_shard_names(count)) for count in (20, 21))
    moved_to_new_shard = Counter(
        new == "shard-00020" for old, new in zip(before, after) if old != new
    )
    assert moved_to_new_shard[True] in (len(after) // 21, len(after) // 21 + 1)
    assert moved_to_new_shard[False] < 0.01 * len(after)


@pytest.mark.parametrize(
    ("shards", "size"), [(["a"], 100), ([], 7), ("abc", 2), ({"a": 0}, 7)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        assign_slots(shards, size)


def test_edge_case_rows_are_assigned_by_broadcast_join(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "again"),
        (None, "a"),
        (None, "b"),
        (-(2**63), ""),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'old' AS shard", "-1 AS slot", "2 AS owner"
    )
    sharded_df = assign_shards(docs, "doc_id", "abc", 101)
    lookup_table = assign_slots("abc", 101)
    assert sharded_df.columns == ["doc_id", "text", "owner", "slot", "shard"]
    actual = collect_sorted_rows(sharded_df, "doc_id", "slot", "shard")
    assert len(actual) == len(rows) and actual[-1] == actual[-2]
    assert all(slot == hash_slot(key, 101) for key, slot, _ in actual[:-2])
    assert all(shard == lookup_table[slot] for _, slot, shard in actual)
    plan = get_physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and not re.search(
        "hashpartitioning|Python|Arrow", plan
    )


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert write_shards(
        documents(spark, []), "doc_id", "ab", str(tmp_path / "out"), 7
    ).isEmpty()


def test_lookup_table_matches_reference_maglev_hashing():
    size, preferences, shard_by_slot = 211, {}, {}
    for name in "abcde":
        digest = hashlib.sha256(name.encode()).hexdigest()
        offset, stride = int(digest[:16], 16), int(digest[16:32], 16) % (size - 1) + 1
        preferences[name] = [(offset + step * stride) % size for step in range(size)]
    for name in islice(cycle(preferences), size):
        shard_by_slot[
            [slot for slot in preferences[name] if slot not in shard_by_slot][0]
        ] = name
    assert assign_slots("edcba", size) == [shard_by_slot[slot] for slot in range(size)]
