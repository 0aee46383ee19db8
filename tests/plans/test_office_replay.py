"""Replaying office key changes and deletes gives the same result as applying them serially."""

import random

from mortise.plans.replay.office import replay_key_changes
from mortise.schemas.campus import CAMPUS_TABLES
from mortise.schemas.restaurant import RESTAURANT_TABLES
from tests.support.frames import assert_same_rows, collect_sorted_rows
from tests.support.inputs import NOON, make_input, make_request
from tests.support.serial_replay import SerialReplay

TABLES = RESTAURANT_TABLES + CAMPUS_TABLES
PARENTS = sorted({fk.parent.name for table in TABLES for fk in table.foreign_keys})


def random_stored_rows(rng: random.Random) -> dict[str, list[dict]]:
    """Generate six rows per table. Any foreign key but `order_id` may reference a missing row."""

    def random_foreign_keys(table) -> dict:
        columns = [fk.column for fk in table.foreign_keys]
        return {
            name: rng.randint(1, 6 if name == "order_id" else 9) for name in columns
        }

    return {
        table.name: [{"id": n, **random_foreign_keys(table)} for n in range(1, 7)]
        for table in TABLES
    }


def make_conflicting_requests(rng: random.Random, n_requests: int) -> list[dict]:
    return [
        make_request(
            request_id,
            f"{rng.choice(PARENTS)} {rng.choice(['REKEY', 'REKEY', 'DELETE'])}",
            row_id=rng.choice([None, *range(1, 11)]),
            new_id=rng.choice([None, *range(4, 11)]),
        )
        for request_id in range(1, n_requests + 1)
    ]


def test_changes_to_all_parent_tables_match_serial_replay(spark, store, tmp_path):
    rng = random.Random(1)
    rows = random_stored_rows(rng)
    log = make_conflicting_requests(rng, 160)
    staff_rows = [
        (name, row) for name in ("departments", "instructors") for row in rows[name]
    ]
    staff_inserts = [
        make_request(n, f"{t} INSERT", row, row_id=row["id"])
        for n, (t, row) in enumerate(staff_rows)
    ]
    input_dir = make_input(
        tmp_path, rows, app_requests=staff_inserts, office_requests=log[::-1] + log[:9]
    )

    result = replay_key_changes(spark, input_dir, store.root)
    instructors = [row | {"hired_at": NOON.date()} for row in rows["instructors"]]
    expected = SerialReplay(rows | {"instructors": instructors, "app_requests": log})
    assert_same_rows(
        collect_sorted_rows(result, "request_id", "outcome"), expected.outcomes.items()
    )
    for table in TABLES:
        expected_rows = [
            tuple(map(row.get, table.names))
            for row in expected.rows[table.name].values()
        ]
        assert_same_rows(
            collect_sorted_rows(store.read(table.name), *table.names), expected_rows
        )

    accepted = [
        request
        for request in log
        if expected.outcomes[request["request_id"]] == "accepted"
    ]
    assert {
        request["target"] for request in accepted if request["op"] == "REKEY"
    } == set(PARENTS)
    assert set(expected.outcomes.values()) > {
        "invalid",
        "missing",
        "duplicate",
        "blocked",
    }
