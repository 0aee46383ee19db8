"""Change batches rewrite only the affected files and are applied exactly once."""

from datetime import date, timedelta

import pytest

from mortise.plans.restaurant.order_store import OrderStore, maintain_order_store
from mortise.sql_text import load_sql
from tests.support.frames import collect_sorted_rows, run_sql
from tests.support.inputs import NOON, make_input, make_request

SECOND = NOON + timedelta(days=40)
THIRD = NOON + timedelta(days=60)


def test_interrupted_maintenance_resumes_and_rewrites_only_affected_files(
    spark, store, tmp_path, monkeypatch
):
    orders = [(n, 1, None, "OPEN", 7, NOON + timedelta(days=n // 2)) for n in range(12)]
    lines = [(100 + n, n // 2, n, 1, 10, NOON) for n in range(28)]
    log = [
        make_request(1, "food_orders UPDATE", {"status": "pAíd"}, row_id=0),
        make_request(2, "order_items UPDATE", {"qty": 5}, row_id=100),
        make_request(3, "order_items DELETE", row_id=101),
        make_request(4, "order_items DELETE", row_id=101),
        make_request(5, "food_orders UPDATE", {"status": "LOST"}, row_id=2),
        make_request(6, "food_orders DELETE", row_id=12, sent_at=THIRD),
        make_request(
            7, "food_orders UPDATE", {"table_number": 4}, row_id=12, sent_at=SECOND
        ),
        make_request(8, "food_orders DELETE", row_id=1, sent_at=SECOND),
        make_request(9, "order_items UPDATE", {"qty": 2}, row_id=102, sent_at=SECOND),
        make_request(10, "order_items DELETE", row_id=126, sent_at=SECOND),
        make_request(11, "diners DELETE", row_id=1),
    ]
    orders.append((12, 1, None, "OPEN", 7, None))
    input_dir = make_input(
        tmp_path, food_orders=orders, order_items=lines * 2, app_requests=log * 2
    )
    original_publish = OrderStore.publish

    def interrupt_second_batch(order_store, state):
        if state.endswith("-2"):
            raise InterruptedError
        original_publish(order_store, state)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OrderStore, "publish", interrupt_second_batch)
        maintain_order_store(spark, input_dir, store.root)
    report = collect_sorted_rows(maintain_order_store(spark, input_dir, store.root))
    assert report == collect_sorted_rows(
        run_sql(input_dir, load_sql("maintain_order_store"))
    )
    assert report == [
        (1, date(2025, 8, 1), 3, 2, 1, 3, 70),
        (2, date(2025, 8, 1), 1, 1, 1, 1, 50),
        (2, None, 1, 1, 0, 2, 20),
        (3, None, 1, 0, 0, 0, 0),
    ]
    quarantined = [
        collect_sorted_rows(store.read(f"quarantine/batch-{n}"), "request_id")
        for n in (1, 2, 3)
    ]
    assert quarantined == [[(4,), (5,)], [(9,), (10,)], []]

    remaining_orders = collect_sorted_rows(
        store.read("food_orders"), "id", "status", "subtotal_cents"
    )
    assert remaining_orders == [(0, "PAID", 7), *((n, "OPEN", 7) for n in range(2, 12))]
    assert collect_sorted_rows(store.read("order_items"), "id", "qty")[:2] == [
        (100, 5),
        (104, 1),
    ]
    for name in ("food_orders", "order_items"):
        versions = sorted(path.split("/")[-3] for path in store.parts(name)[:-1])
        assert versions == ["v000001"] * 5 + ["v000003"]

    locations_before = store.locations("*")
    assert (
        collect_sorted_rows(maintain_order_store(spark, input_dir, store.root))
        == report
    )
    assert store.locations("*") == locations_before
