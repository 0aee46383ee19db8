"""Replaying the write log gives the same result as applying its requests serially."""

import random
from datetime import date, datetime
from itertools import count

import pytest

from mortise.operators import key_log, lifetimes
from mortise.operators.key_log import Settlement
from mortise.plans.replay.write_log import replay_write_log
from mortise.schemas.campus import CAMPUS_TABLES
from mortise.schemas.restaurant import RESTAURANT_TABLES
from tests.support import documents
from tests.support.frames import assert_same_rows, collect_sorted_rows
from tests.support.inputs import (
    LANDED_TABLE_NAMES,
    NOON,
    hours,
    make_input,
    oid,
    read_sample,
    make_request,
)
from tests.support.serial_replay import SerialReplay

COMPARED_COLUMNS = {
    **{table.name: table.names for table in RESTAURANT_TABLES + CAMPUS_TABLES},
    "listings": ["_id", "title", "status", "price", "updated_at"],
    "users": ["_id", "email"],
    "inquiries": ["_id", "message"],
    "appointments": ["_id", "scheduled_at"],
}


def assert_replayed(result, store, tables) -> SerialReplay:
    expected = SerialReplay(tables)
    assert_same_rows(
        collect_sorted_rows(result, "request_id", "outcome"), expected.outcomes.items()
    )
    for name, columns in COMPARED_COLUMNS.items():
        rows = [tuple(map(row.get, columns)) for row in expected.rows[name].values()]
        assert_same_rows(collect_sorted_rows(store.read(name), *columns), rows)
    return expected


def make_conflicting_tables(seed: int, n_requests: int) -> dict[str, list[dict]]:
    """Generate tables and a log in which nearly all requests contend for a small set of keys."""
    rng = random.Random(seed)

    def random_key(max_key: int = 12) -> int:
        return rng.randint(1, max_key)

    def random_item() -> dict:
        return {
            "menu_item_id": random_key(9),
            "qty": random_key(3),
            "unit_price_cents": 100,
        }

    payload_factories = {
        "diners INSERT": lambda: {"name": "N", "phone": "1"},
        "reservations INSERT": lambda: {
            "customer_id": random_key(),
            "reserved_at": "2025-08-01 19:00:00",
            "party_size": rng.choice([2] * 9 + ["two"]),
        },
        "food_orders INSERT": lambda: {
            "customer_id": random_key(),
            "items": [random_item() for _ in range(random_key(2))],
        },
        "food_orders UPDATE": lambda: rng.choice(
            [{"status": "paid"}, {"table_number": random_key()}]
        ),
        "order_items UPDATE": lambda: {"qty": random_key()},
        "departments INSERT": lambda: {"code": f"D{random_key(9)}", "name": "D"},
        "instructors INSERT": lambda: {
            "full_name": "I",
            "email": f"{random_key()}",
            "department_id": random_key(),
        },
        "students INSERT": lambda: {
            "student_no": f"S{random_key()}",
            "full_name": "S",
            "email": f"{random_key()}",
        },
        "sections INSERT": lambda: {
            "course_id": random_key(4),
            "term_id": random_key(3),
            "section_code": "A",
            "instructor_id": rng.choice([None, random_key()]),
        },
        "enrollments INSERT": lambda: {
            "student_no": f"S{random_key(6)}",
            "section_id": random_key(),
        },
        "enrollments UPDATE": lambda: {"grade": rng.choice(["A", "B", None])},
        "users INSERT": lambda: documents.user(
            _id=oid(random_key()), email=f"{random_key()}@example.test"
        ),
        "listings INSERT": lambda: documents.make_listing(_id=oid(random_key())),
        "listings UPDATE": lambda: {"_id": oid(random_key()), "price": random_key()},
    }
    tables_without_deletes = ("reservations", "enrollments")
    delete_kinds = [
        f"{t.name} DELETE"
        for t in RESTAURANT_TABLES + CAMPUS_TABLES
        if t.name not in tables_without_deletes
    ]
    kinds = [*payload_factories, *delete_kinds, "diners REKEY", "sections REKEY"]
    log = [
        make_request(
            request_id,
            kind,
            payload_factories[kind]() if kind in payload_factories else None,
            statement_id=request_id // 25,
            row_id=random_key(),
            new_id=random_key(16),
            sent_at=hours(random_key()),
        )
        for request_id, kind in enumerate(rng.choices(kinds, k=n_requests), 1)
    ]
    row_factories = {
        "diners": lambda: {"name": "N", "phone": "1", "created_at": NOON},
        "menu_items": lambda: {"name": "M"},
        "reservations": lambda: {
            "customer_id": random_key(30),
            "reserved_at": datetime(2025, 8, 1),
        },
        "food_orders": lambda: {
            "customer_id": random_key(),
            "status": "OPEN",
            "subtotal_cents": 0,
        },
        "order_items": lambda: {
            "order_id": random_key(8),
            **random_item(),
            "sent_at": NOON,
        },
        "terms": lambda: {"name": f"T{random_key()}", "start_date": date(2025, 1, 1)},
        "courses": lambda: {"department_id": random_key(), "code": "C"},
        "students": lambda: {
            "student_no": f"S{random_key(6)}",
            "email": f"{random_key()}",
        },
        "sections": lambda: {
            "course_id": random_key(4),
            "term_id": random_key(3),
            "section_code": "A",
            "instructor_id": random_key(),
        },
        "enrollments": lambda: {
            "student_id": random_key(8),
            "section_id": random_key(8),
        },
    }
    initial_rows = {
        name: [{"id": n, **make_row()} for n in range(1, 7)]
        for name, make_row in row_factories.items()
    }
    return {
        **initial_rows,
        "listings": [documents.stored_listing(1)],
        "app_requests": log,
    }


def test_conflicting_requests_match_serial_replay(spark, store, tmp_path):
    tables = make_conflicting_tables(seed=3, n_requests=600)
    result = replay_write_log(spark, make_input(tmp_path, tables), store.root)
    outcomes = set(assert_replayed(result, store, tables).outcomes.values())
    assert outcomes >= {
        "accepted",
        "blocked",
        "duplicate",
        "missing",
        "orphan",
        "rolled_back",
    }


def test_interrupted_replay_of_sample_log_resumes(spark, store, data_dir, monkeypatch):
    sample_dir = data_dir / "sf0.001"

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Settlement, "__init__", interrupt)
        replay_write_log(spark, str(sample_dir), store.root)
    assert not store.has("diners")
    location_before = store.location("users")

    assert_replayed(
        replay_write_log(spark, str(sample_dir), store.root),
        store,
        read_sample(sample_dir),
    )
    assert store.location("users") == location_before


def test_long_rekey_chains_converge_in_few_passes(spark, store, tmp_path):
    def make_chain(start: int, length: int) -> list[tuple[int, int]]:
        return [(start + step, start + step + 1) for step in range(length)]

    # One diner is rekeyed 1,000 times. The other chains start from a missing row, hit an existing
    # key halfway, or need each rekey to free the next one's target key while the first one fails.
    rekeys = [
        *make_chain(1000, 1000),
        *make_chain(3000, 100),
        *make_chain(4000, 100),
        *make_chain(1, 99)[::-1],
    ]
    log = [
        make_request(n, "diners REKEY", row_id=old, new_id=new)
        for n, (old, new) in enumerate(rekeys, 1)
    ]
    diners = [{"id": n, "name": str(n)} for n in (*range(1, 101), 1000, 4000, 4050)]
    tables = {name: [] for name in LANDED_TABLE_NAMES} | {
        "diners": diners,
        "app_requests": log,
    }
    tables["food_orders"] = [{"id": 1, "customer_id": 1000}]

    result = replay_write_log(spark, make_input(tmp_path, tables), store.root)
    assert_replayed(result, store, tables)
    assert collect_sorted_rows(store.read("food_orders"), "customer_id") == [(2000,)]
    (latest_location,) = store.locations("progress/*/restaurant/applied").values()
    assert int(latest_location[-6:]) <= 3


def test_alternating_deletes_and_inserts_converge_in_few_passes(
    spark, store, tmp_path, monkeypatch
):
    cycles = (
        [
            ("instructors INSERT", {"full_name": "I", "email": "same"}, 7),
            ("instructors DELETE", None, 7),
            ("students INSERT", {"student_no": "same", "full_name": "S"}, None),
            ("students DELETE", None, generated_id),
        ]
        for generated_id in range(1, 1001)
    )
    steps = enumerate(step for cycle in cycles for step in cycle)
    log = [
        make_request(n, kind, payload, row_id=key) for n, (kind, payload, key) in steps
    ]
    tables = {name: [] for name in LANDED_TABLE_NAMES} | {"app_requests": log}
    original_same_rows = lifetimes.same_rows
    pass_counter = count(1)

    def same_rows_with_pass_limit(*args):
        assert next(pass_counter) <= 5
        return original_same_rows(*args)

    for module in (lifetimes, key_log):
        monkeypatch.setattr(module, "same_rows", same_rows_with_pass_limit)
    result = replay_write_log(spark, make_input(tmp_path, tables), store.root)
    assert set(assert_replayed(result, store, tables).outcomes.values()) == {"accepted"}
