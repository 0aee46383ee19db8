"""Replay the full back-office request log against the loaded restaurant and campus databases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, max_by

from mortise.operators.admission import INVALID
from mortise.operators.merge import get_latest_values, update_by_key
from mortise.operators.serial.replay import (
    APPLIED,
    SerialReplay,
    by_first_id,
    get_table_final_states,
    get_final_states,
    apply_final_states,
    apply_final_states_to_stored,
)
from mortise.operators.serial.stretches import STEPS_PER_SEGMENT
from mortise.plans.campus.load import load_campus
from mortise.plans.replay.office_steps import (
    INSERT_PAYLOADS,
    REQUEST_STEP_POSITION,
    STEP_KEY,
    TABLES,
    UPDATE_PAYLOADS,
    OfficeRequests,
)
from mortise.plans.replay.office_subtotals import OrderLedger
from mortise.plans.restaurant.load import load_restaurant
from mortise.plans.writing import get_quarantine_name
from mortise.schemas.requests import APP_REQUESTS, OFFICE_REQUESTS
from mortise.schemas.restaurant import FOOD_ORDERS
from mortise.schemas.tables import Table
from mortise.sources.scratch import materialize, materialize_all, scratch_scope
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

# Output subdirectory holding the databases in their pre-replay state.
LOADED_FOLDER = "loaded"

_OUTCOMES = "outcomes"
_RESULT_COLUMNS = ("request_id", "outcome", "id", "subtotal_cents", "n_children")


def _get_current_rows(
    table: Table,
    stored: DataFrame,
    requests: OfficeRequests,
    step_results: DataFrame,
    subtotals: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the stored rows and any inserted rows, with updates and subtotals applied.

    ``row`` holds the identifier from ``step_results`` for inserted rows, or else the original id.
    """
    applied = step_results.filter("applied").filter(col("target") == table.name)
    applied = applied.select(*STEP_KEY, "row", "parents")
    changes = []
    if table in UPDATE_PAYLOADS:
        columns = [field.name for field in UPDATE_PAYLOADS[table]]
        edits = requests.valid(table, "UPDATE").join(applied, STEP_KEY)
        latest = get_latest_values(edits, "row", columns, STEP_KEY)
        changes.append(
            (lambda df, values: update_by_key(df, values, "row", columns), latest)
        )
    if table is FOOD_ORDERS:
        latest_subtotals = subtotals.groupBy("account").agg(
            max_by("subtotal_cents", "at")
        )
        changes.append((_with_subtotals, latest_subtotals.toDF("row", "last")))

    stored = stored.withColumn("row", col(table.key))
    for apply_updates, updates in changes:
        stored = apply_updates(stored, by_first_id(updates))
    if table not in INSERT_PAYLOADS:
        return stored, None
    inserted = requests.new_rows(table).join(applied, STEP_KEY).drop(*STEP_KEY)
    for apply_updates, updates in changes:
        inserted = apply_updates(inserted, updates)
    return stored, inserted


def _with_subtotals(orders: DataFrame, last: DataFrame) -> DataFrame:
    joined = orders.join(last, "row", "left")
    return joined.withColumn("subtotal_cents", coalesce("last", "subtotal_cents"))


def _outcomes(
    raw_requests: DataFrame,
    requests: OfficeRequests,
    step_results: DataFrame,
    subtotals: DataFrame,
) -> DataFrame:
    """Return the raw requests with the result columns, plus ``reasons`` for invalid requests."""
    n_children_sql = "IF(new_id <=> key, 0, coalesce(n_children, 0))"
    request_results = (
        step_results.filter(col("place") == REQUEST_STEP_POSITION)
        .join(subtotals, "at", "left")
        .selectExpr(
            "request_id",
            "outcome AS verdict",
            "IF(applied AND op = 'INSERT', key, NULL) AS id",
            "subtotal_cents",
            f"IF(applied AND op IN ('DELETE', 'REKEY'), {n_children_sql}, NULL) AS n_children",
        )
    )
    return (
        raw_requests.join(requests.screened(), "request_id", "left")
        .join(request_results, "request_id", "left")
        .withColumn(
            "reasons", expr("IF(outcome IS NULL, array('op: not offered'), reasons)")
        )
        .withColumn("outcome", coalesce("verdict", lit(INVALID)))
    )


def _replay(source: Source, store: Store, fingerprint: str, stretch_steps: int) -> None:
    raw_requests = materialize(source.rows(OFFICE_REQUESTS))
    initial_store = store.folder(LOADED_FOLDER)
    restaurant, campus, requests = store.side_by_side(
        {
            "restaurant": partial(load_restaurant, source, initial_store),
            "campus": partial(load_campus, source, initial_store),
            "requests": partial(OfficeRequests, raw_requests),
        }
    ).values()
    replay = SerialReplay(
        requests.steps, restaurant.loaded | campus.loaded, stretch_steps
    )
    ledger = OrderLedger(replay)
    step_results = replay.settle(
        ledger.objections, store.folder(f"progress/{fingerprint}")
    )
    final_states, subtotals = materialize_all(
        get_final_states(step_results), ledger.subtotals(step_results)
    )
    stored_states = store.side_by_side(
        {
            t: partial(by_first_id, get_table_final_states(t, final_states))
            for t in TABLES
        }
    )

    def write_table(table: Table) -> None:
        stored, inserted = _get_current_rows(
            table, replay.db[table], requests, step_results, subtotals
        )
        df = apply_final_states_to_stored(table, stored, stored_states).select(
            *table.names
        )
        if inserted is not None:
            df = df.union(
                apply_final_states(table, inserted, final_states).select(*table.names)
            )
        store.write(table.name, df)
        store.mark_without_copies(table.name)
        store.stamp(table.name, fingerprint)

    def write_outcomes() -> None:
        outcomes = materialize(
            _outcomes(raw_requests, requests, step_results, subtotals)
        )
        rejected = outcomes.filter(col("outcome") != APPLIED)
        rejected = rejected.select(*OFFICE_REQUESTS.names, "outcome", "reasons")
        store.write(get_quarantine_name(OFFICE_REQUESTS.name), rejected)
        store.write(_OUTCOMES, outcomes.select(*_RESULT_COLUMNS))
        store.stamp(_OUTCOMES, fingerprint)

    writes = {table.name: partial(write_table, table) for table in TABLES}
    writes[_OUTCOMES] = write_outcomes
    store.side_by_side(
        {
            n: write
            for n, write in writes.items()
            if not store.is_stamped(n, fingerprint)
        }
    )


def replay_office_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stretch_steps: int = STEPS_PER_SEGMENT,
) -> DataFrame:
    """Load the restaurant and campus databases and replay the office log with serial semantics.

    Each request gets the first matching outcome: ``invalid`` (bad operation, payload or field
    value), ``missing`` (target row not found), ``orphan``, ``duplicate``, ``blocked`` (a restricted
    delete), ``overflow`` (the subtotal constraint) or ``applied``. Key changes cascade to foreign
    keys, deletes cascade or set null, and updates set only the fields in their payload.

    An insert keeps its explicit id. Without one, it consumes the table's next sequence value even
    if it is later rejected, as do an order's items. Restaurant sequences advance to any higher id
    that is stored. Campus sequences never do, so generated ids can collide with explicit ones.

    Writes the initial databases to ``loaded/``, the twelve final tables and a quarantine table. An
    interrupted run resumes from its last pass over the log. Each task evaluates at most
    ``stretch_steps`` consecutive requests. Columns: ``request_id, outcome`` and, if applied, an
    insert's ``id``, the ``subtotal_cents`` stored after an order line request, and
    ``n_children``, the number of child rows removed or updated by a delete or key change.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    fingerprint = (
        f"office-{source.fingerprint([*TABLES, APP_REQUESTS, OFFICE_REQUESTS])}"
    )
    if not all(
        store.is_stamped(name, fingerprint)
        for name in (_OUTCOMES, *(t.name for t in TABLES))
    ):
        with scratch_scope(spark):
            _replay(source, store, fingerprint, stretch_steps)
    return store.read(_OUTCOMES)
