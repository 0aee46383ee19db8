"""Replay back-office key changes and deletes, which can target any parent table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mortise.operators.joins import union_all
from mortise.operators.lifetimes import build_history
from mortise.plans.campus.staff import read_staff
from mortise.plans.replay.steps import Replay, get_final_tables
from mortise.schemas.campus import CAMPUS_TABLES, ENROLLMENTS
from mortise.schemas.requests import APP_REQUESTS, OFFICE_REQUESTS
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    MENU_ITEMS,
    RESTAURANT_TABLES,
)
from mortise.schemas.tables import Table
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

_INPUTS = (*RESTAURANT_TABLES, *CAMPUS_TABLES, APP_REQUESTS, OFFICE_REQUESTS)

# Parent tables replayed together in each stage. Orders go first: their requests depend on no other
# table, and deleting an order can unblock deletes of its diner and of its lines' menu items.
_REPLAY_STAGES = {
    RESTAURANT_TABLES: [(FOOD_ORDERS,), (DINERS, MENU_ITEMS)],
    CAMPUS_TABLES: [
        tuple(table for table in CAMPUS_TABLES if table is not ENROLLMENTS)
    ],
}


def _replay_database(
    source: Source, store: Store, origin: str, tables: Sequence[Table]
) -> DataFrame:
    """Replay the log against one database, write its final tables and return request outcomes."""

    def read_stored(table: Table) -> DataFrame:
        return (
            source.rows(table)
            if table.landed
            else materialize(read_staff(source, table))
        )

    db, outcomes = {table: build_history(read_stored(table)) for table in tables}, []
    for parents in _REPLAY_STAGES[tables]:
        checkpoint_store = Store(
            store.spark, f"{store.root}/progress/{origin}/{parents[0].name}"
        )
        replay = Replay(source, checkpoint_store)
        requests = replay.key_requests(parents, parents, OFFICE_REQUESTS)
        settlement = replay.settle([requests], db, parents)
        replay.record(settlement.verdicts)
        outcomes.append(replay.outcomes())
        db = {
            table: settlement.follow_keys(table, history)
            for table, history in db.items()
        }
    store.write_all(get_final_tables(db))
    return union_all(outcomes)


def replay_key_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply back-office key changes and deletes to all nine parent tables with serial semantics.

    Requests take effect in arrival order, so a row can be rekeyed repeatedly, and two rows can swap
    keys via a temporary key. Key changes cascade to all foreign keys. A delete cascades, sets null
    or is blocked based on the table state at that time. An existing orphaned foreign key resolves
    to the first row given that key. Inserts, updates and deletes of other tables are not applied.

    Writes the twelve tables. An interrupted run resumes from its last pass over the log.
    Columns: ``request_id, target, op, row_id, new_id, outcome``. The outcome is accepted, invalid
    (new key violates a column constraint), missing, duplicate (new key already exists) or blocked.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    fingerprint = f"keys-{source.fingerprint(_INPUTS)}"
    outcomes = store.side_by_side(
        {
            tables: partial(_replay_database, source, store, fingerprint, tables)
            for tables in _REPLAY_STAGES
        }
    )
    raw_requests = source.rows(OFFICE_REQUESTS, "target", "op", "row_id", "new_id")
    return raw_requests.join(union_all(outcomes.values()).drop("row_key"), "request_id")
