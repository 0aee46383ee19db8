"""Replaying the full office log gives the same result as applying its requests serially."""

import random
from datetime import date, datetime

import pytest

from mortise import Source, Store
from mortise.operators.diff import apply_diff
from mortise.operators.serial.replay import VERDICTS, SerialReplay
from mortise.plans.replay.office_log import LOADED_FOLDER, replay_office_log
from mortise.plans.replay.office_steps import PARENTS, TABLES
from mortise.plans.versions import diff_database_versions
from mortise.schemas.requests import OFFICE_REQUESTS
from tests.support.frames import assert_same_rows, collect_sorted_rows
from tests.support.inputs import NOON, hours, make_input, make_request
from tests.support.serial_office import SerialOfficeReplay


def read_stored_tables(store: Store) -> dict[str, list[dict]]:
    return {
        table.name: store.read(table.name).toArrow().to_pylist() for table in TABLES
    }


def assert_replayed(result, input_dir: str, store: Store) -> SerialOfficeReplay:
    log = (
        Source(store.spark, input_dir).delivered(OFFICE_REQUESTS).toArrow().to_pylist()
    )
    expected = SerialOfficeReplay(read_stored_tables(store.folder(LOADED_FOLDER)), log)
    assert_same_rows(collect_sorted_rows(result), expected.results)
    for table in TABLES:
        rows = [
            tuple(map(row.get, table.names))
            for row in expected.rows[table.name].values()
        ]
        assert_same_rows(
            collect_sorted_rows(store.read(table.name), *table.names), rows
        )
    return expected


def count_passes(store: Store) -> int:
    (latest_location,) = store.locations(f"progress/*/{VERDICTS}").values()
    return int(latest_location[-6:])


def stop_after(monkeypatch, store: Store, max_passes: int) -> None:
    """Interrupt the replay if it starts another pass after completing `max_passes`."""
    original_judge = SerialReplay._judge

    def run_pass_or_interrupt(*args):
        if (
            store.locations(f"progress/*/{VERDICTS}")
            and count_passes(store) == max_passes
        ):
            raise InterruptedError
        return original_judge(*args)

    monkeypatch.setattr(SerialReplay, "_judge", run_pass_or_interrupt)


def make_order_line(
    order_id: int, menu_item_id: int, qty: int = 1, price: int = 100
) -> dict:
    return {
        "order_id": order_id,
        "menu_item_id": menu_item_id,
        "qty": qty,
        "unit_price_cents": price,
    }


def make_valid_input(tmp_path, log: list[dict]) -> str:
    """Write an input with four valid rows per table; only the first three have child rows."""
    row_factories = {
        "diners": lambda n, fk: (n, "N", "1", None, NOON),
        "menu_items": lambda n, fk: (n, "M", "MAIN", 100, True, NOON),
        "reservations": lambda n, fk: (n, 1, datetime(2025, 8, 1), 2, "BOOKED", NOON),
        "food_orders": lambda n, fk: (n, fk, None, "OPEN", 77, NOON),
        "order_items": lambda n, fk: (n, fk, 1 + n % 3, 1, 100, NOON),
        "terms": lambda n, fk: (n, f"T{n}", date(2025, 1, 1), date(2025, 6, 1)),
        "courses": lambda n, fk: (n, 1 + n % 2, f"C{n}", "C", 3),
        "students": lambda n, fk: (n, f"S{n}", "S", f"{n}", date(2025, 1, 1)),
        "sections": lambda n, fk: (n, fk, 1 + n % 3, "A", fk, 30),
        "enrollments": lambda n, fk: (n, fk, 1 + n % 3, date(2025, 1, 1), "B"),
    }
    rows = {
        name: [make_row(n, min(n, 3)) for n in range(1, 5)]
        for name, make_row in row_factories.items()
    }
    staff_inserts = [
        make_request(2 * n + offset, f"{table} INSERT", payload, row_id=n)
        for n in range(1, 5)
        for offset, table, payload in [
            (0, "departments", {"code": f"D{n}", "name": "D"}),
            (1, "instructors", {"full_name": "I", "email": f"{n}", "department_id": n}),
        ]
    ]
    return make_input(
        tmp_path, rows, app_requests=staff_inserts, office_requests=log[::-1] + log[:9]
    )


def make_conflicting_log(seed: int, n_requests: int) -> list[dict]:
    """Generate a log in which nearly all requests contend for a small set of keys."""
    rng = random.Random(seed)

    def random_key(max_key: int = 7) -> int:
        return rng.randint(1, max_key)

    def random_qty() -> int:
        return rng.choice([1, 1, 1, 2, 3, -1])

    def random_item() -> dict:
        return make_order_line(
            random_key(5),
            random_key(5),
            random_qty(),
            rng.choice([100, 100, 2**30, 2**31, 2**32]),
        )

    payload_factories = {
        "diners INSERT": lambda: {
            "name": "N",
            "phone": rng.choice(["1", "1", "1" * 21]),
        },
        "reservations INSERT": lambda: {
            "customer_id": random_key(),
            "reserved_at": "2025-08-01 19:00:00",
            "party_size": 2,
        },
        "food_orders INSERT": lambda: {
            "customer_id": random_key(5),
            "items": [random_item() for _ in range(random_key(3) - 1)],
        },
        "order_items INSERT": random_item,
        "food_orders UPDATE": lambda: rng.choice(
            [{"status": "paid"}, {"table_number": random_key()}]
        ),
        "order_items UPDATE": lambda: {"qty": random_qty()},
        "instructors INSERT": lambda: {
            "full_name": "I",
            "email": f"{random_key(12)}",
            "department_id": rng.choice([None, random_key()]),
        },
        "students INSERT": lambda: {
            "student_no": f"S{random_key(9)}",
            "full_name": "S",
            "email": rng.choice([None, f"{random_key()}"]),
        },
        "sections INSERT": lambda: {
            "course_id": random_key(4),
            "term_id": random_key(4),
            "section_code": "A",
            "instructor_id": rng.choice([None, random_key()]),
        },
        "enrollments INSERT": lambda: {
            "student_no": f"S{random_key(5)}",
            "section_id": random_key(5),
        },
        "enrollments UPDATE": lambda: rng.choice(
            [{"grade": "A"}, {"grade": None}, {}, "{"]
        ),
    }
    kinds = (
        [*payload_factories] * 3
        + ["order_items INSERT"] * 9
        + ["order_items DELETE"] * 2
    )
    kinds += [f"{table.name} {op}" for table in PARENTS for op in ("DELETE", "REKEY")]
    return [
        make_request(
            request_id,
            kind,
            payload_factories[kind]() if kind in payload_factories else None,
            row_id=(
                rng.choice([None, random_key(14), random_key(14) - 2])
                if "INSERT" in kind
                else random_key()
            ),
            new_id=rng.choice([None, -1, *range(1, 9)]),
            sent_at=hours(random_key()),
        )
        for request_id, kind in enumerate(
            rng.choices([*kinds, "terms INSERT"], k=n_requests), 1
        )
    ]


def test_conflicting_requests_match_serial_replay(spark, store, tmp_path):
    input_dir = make_valid_input(tmp_path, make_conflicting_log(seed=1, n_requests=250))
    expected = assert_replayed(
        replay_office_log(spark, input_dir, store.root), input_dir, store
    )

    rejected = [result[:2] for result in expected.results if result[1] != "applied"]
    assert len({outcome for _, outcome in rejected}) == 6
    assert (
        collect_sorted_rows(
            store.read("quarantine/office_requests"), "request_id", "outcome"
        )
        == rejected
    )


def test_long_dependency_chains_converge_in_few_passes(
    spark, store, tmp_path, monkeypatch
):
    stop_after(monkeypatch, store, 8)
    student = {"student_no": "new", "full_name": "S"}
    cycles = [
        [
            ("diners REKEY", None, {"row_id": 100 + n if n else 1, "new_id": 101 + n}),
            ("students INSERT", student, {}),
            ("students DELETE", None, {"row_id": 5 + n}),
            ("food_orders INSERT", {"customer_id": 2}, {"row_id": 9}),
            ("order_items INSERT", make_order_line(9, 1), {"row_id": 9}),
            ("food_orders DELETE", None, {"row_id": 9}),
            ("order_items INSERT", make_order_line(4, 1, price=2**31), {"row_id": 8}),
            ("order_items INSERT", make_order_line(4, 2, price=2**31), {}),
            ("order_items DELETE", None, {"row_id": 8}),
        ]
        for n in range(1000)
    ]
    steps = [step for cycle in cycles for step in cycle]
    input_dir = make_valid_input(
        tmp_path, [make_request(n, k, p, **ids) for n, (k, p, ids) in enumerate(steps)]
    )
    assert_replayed(
        replay_office_log(spark, input_dir, store.root, stretch_steps=700),
        input_dir,
        store,
    )
    assert collect_sorted_rows(
        store.read("reservations").select("customer_id").distinct()
    ) == [(1100,)]


def test_interrupted_replay_resumes_and_its_diff_reproduces_final_tables(
    spark, store, data_dir, monkeypatch
):
    sample_dir = str(data_dir / "sf0.01")
    replay_store = store.folder("replayed")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        stop_after(patch, replay_store, 2)
        diff_database_versions(spark, sample_dir, store.root)
    changes = diff_database_versions(spark, sample_dir, store.root)
    locations_before = replay_store.locations("*")
    assert_replayed(
        replay_office_log(spark, sample_dir, replay_store.root),
        sample_dir,
        replay_store,
    )
    assert replay_store.locations("*") == locations_before

    initial_store = replay_store.folder(LOADED_FOLDER)
    expected = []
    for (name, old), new in zip(
        read_stored_tables(initial_store).items(),
        read_stored_tables(replay_store).values(),
    ):
        old, new = (
            {row["id"]: row | {"sent_at": None} for row in rows} for rows in (old, new)
        )
        expected += [(name, key, "deleted", None) for key in old.keys() - new.keys()]
        expected += [(name, key, "inserted", None) for key in new.keys() - old.keys()]
        for key in old.keys() & new.keys():
            if changed_columns := sorted(
                c for c in old[key] if old[key][c] != new[key][c]
            ):
                expected.append((name, key, "updated", ",".join(changed_columns)))
        replica = apply_diff(
            initial_store.read(name), store.read(f"changes/{name}"), "id"
        )
        assert collect_sorted_rows(replica.drop("sent_at")) == collect_sorted_rows(
            replay_store.read(name).drop("sent_at")
        )
    assert_same_rows(collect_sorted_rows(changes), expected)


def test_diff_compares_arbitrary_versions(spark, tmp_path):
    diners = [(1, "A", "1", None), (2, "B", "2", "b"), (3, "C", None, None)]
    old_dir = make_input(
        tmp_path / "old", diners=diners, order_items=[(1, 1, 1, 1, 5, NOON)] * 2
    )
    diners = [(1, "a", "1", ""), (4, "B", "2", "b"), (3, "C", None, None)]
    new_dir = make_input(
        tmp_path / "new", diners=diners, order_items=[(1, 1, 1, 1, 5, hours(1))]
    )
    assert collect_sorted_rows(
        diff_database_versions(spark, old_dir, new_dir=new_dir)
    ) == [
        ("diners", 1, "updated", "email,name"),
        ("diners", 2, "deleted", None),
        ("diners", 4, "inserted", None),
    ]
