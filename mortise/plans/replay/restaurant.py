"""Replay the write log for the restaurant database."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mortise.operators import admission
from mortise.operators.joins import lookup
from mortise.operators.keys import assign_ids, get_max_id
from mortise.operators.lifetimes import INSERTED, STORED, expire_rows, build_history
from mortise.operators.merge import update_by_key
from mortise.plans.replay.steps import Replay, get_final_tables
from mortise.plans.restaurant.changes import EDITABLE_COLUMNS, screen_order_edits
from mortise.plans.restaurant.inserts import explode_order_items, screen_orders
from mortise.plans.writing import screen_inserts
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    LINE_EDIT,
    MENU_ITEMS,
    NEW_DINER,
    NEW_RESERVATION,
    ORDER_ITEMS,
    RESERVATIONS,
    RESTAURANT_TABLES,
)
from mortise.schemas.tables import Table
from mortise.session import run_in_parallel
from mortise.sources.scratch import materialize

_PARENTS = (DINERS, MENU_ITEMS)


def _validate_statements(requests: DataFrame) -> DataFrame:
    """Validate reservations, which commit atomically when their statement's last row arrives."""
    validated = materialize(screen_inserts(requests, RESERVATIONS, NEW_RESERVATION))
    commit_times = validated.groupBy("statement_id").agg(
        F.max("request_id").alias("at")
    )
    return lookup(
        admission.roll_back_statements(validated, "statement_id"),
        commit_times,
        "statement_id",
    )


_VALIDATORS = {
    DINERS: partial(screen_inserts, table=DINERS, fields=NEW_DINER),
    RESERVATIONS: _validate_statements,
    FOOD_ORDERS: screen_orders,
}


def _admit(replay: Replay, table: Table) -> DataFrame:
    return replay.admit(
        table, _VALIDATORS[table](replay.source.requests(table.name, "INSERT"))
    )


def _apply_order_and_line_deletes(replay: Replay, db: dict[Table, DataFrame]) -> None:
    """Apply order and line deletes, which are never blocked and so can be resolved before inserts."""
    order_deletes = replay.deaths(FOOD_ORDERS, db[FOOD_ORDERS])
    db[FOOD_ORDERS] = expire_rows(db[FOOD_ORDERS], "id", order_deletes)

    # A stored orphan line does not belong to a new order that happens to be assigned its order_id.
    max_stored_order_id = get_max_id(replay.source.delivered(FOOD_ORDERS))
    stored_order_deletes = order_deletes.filter(col("id") <= max_stored_order_id)
    stored_lines = expire_rows(
        db[ORDER_ITEMS].filter(STORED), "order_id", stored_order_deletes
    )
    new_lines = expire_rows(db[ORDER_ITEMS].filter(INSERTED), "order_id", order_deletes)
    lines = materialize(stored_lines.unionByName(new_lines))
    db[ORDER_ITEMS] = expire_rows(lines, "id", replay.deaths(ORDER_ITEMS, lines))


def _apply_updates(replay: Replay, table: Table, history: DataFrame) -> DataFrame:
    """Apply updates to orders or lines. Only inserts set a subtotal; updates leave it stale."""
    requests = replay.requests(table, "UPDATE")
    if table is FOOD_ORDERS:
        validated = screen_order_edits(requests)
        columns = EDITABLE_COLUMNS
    else:
        validated = admission.judge_payloads(requests, LINE_EDIT)
        columns = ("qty",)
    replay.record_deletes(table, history)
    return update_by_key(
        history, replay.edits(validated, history, columns), "id", columns
    )


def replay_restaurant(replay: Replay) -> dict[str, DataFrame]:
    """Replay the log and return the final state of the five restaurant tables."""
    source = replay.source
    inserts = run_in_parallel(
        source.spark, {table: partial(_admit, replay, table) for table in _VALIDATORS}
    )
    max_line_id = get_max_id(source.delivered(ORDER_ITEMS))
    lines = assign_ids(
        explode_order_items(
            inserts[FOOD_ORDERS].withColumnRenamed("id", "order_id"), "order_id", "at"
        ),
        max_line_id,
        ["request_id", "place"],
    )
    new_rows = {**inserts, ORDER_ITEMS: lines}
    db = {
        table: build_history(source.rows(table), new_rows.get(table))
        for table in RESTAURANT_TABLES
    }
    _apply_order_and_line_deletes(replay, db)

    resolution = replay.settle(
        [*inserts.values(), replay.key_requests(_PARENTS, [DINERS])], db, _PARENTS
    )
    replay.record(resolution.verdicts)
    db = {table: resolution.apply(table, history) for table, history in db.items()}
    update_tasks = {
        table: partial(_apply_updates, replay, table, db[table])
        for table in (FOOD_ORDERS, ORDER_ITEMS)
    }
    return get_final_tables(db | run_in_parallel(source.spark, update_tasks))
