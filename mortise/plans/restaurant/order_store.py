"""Incrementally maintain stored orders and lines, at a cost that scales with each change batch."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from mortise.functions.clock import timestamp_literal, utc_date
from mortise.functions.money import line_amount_decimal
from mortise.operators import admission
from mortise.operators.joins import lookup, union_all
from mortise.operators.merge import get_latest_values, update_by_key
from mortise.plans.layouts import fingerprint_settings
from mortise.plans.restaurant.changes import EDITABLE_COLUMNS, screen_order_edits
from mortise.plans.writing import get_quarantine_name, get_rejected_requests
from mortise.schemas.requests import APP_REQUESTS
from mortise.schemas.restaurant import FOOD_ORDERS, LINE_EDIT, ORDER_ITEMS
from mortise.schemas.tables import Table
from mortise.session import Result
from mortise.sources.patching import PatchedTable
from mortise.sources.ranges import FILE_COLUMN
from mortise.sources.scratch import materialize, materialize_all, scratch_scope
from mortise.sources.source import Source, open_folders, select_requests
from mortise.sources.store import Store

DAY = "order_day"

_VALIDATORS = {
    FOOD_ORDERS: screen_order_edits,
    ORDER_ITEMS: partial(admission.judge_payloads, fields=LINE_EDIT),
}


def _get_first_deletes(judged: DataFrame) -> DataFrame:
    return (
        admission.accepted(judged)
        .filter("op = 'DELETE'")
        .groupBy("id")
        .agg(F.min("request_id"))
    )


def _reject_after_delete(
    judged: DataFrame, key_column: str, deletes: DataFrame
) -> DataFrame:
    """Reject requests received after the row referenced by ``key_column`` was deleted."""
    with_deletes = lookup(
        judged, deletes.toDF(key_column, "_deleted"), key_column, "left"
    )
    after_delete_check = {f"{key_column}: deleted": col("request_id") > col("_deleted")}
    return admission.refuse(with_deletes, admission.MISSING, after_delete_check).drop(
        "_deleted"
    )


def _apply_changes(
    rows: DataFrame, judged: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    updates = admission.accepted(judged).filter("op = 'UPDATE'")
    remaining_rows = rows.join(_get_first_deletes(judged), "id", "left_anti")
    return update_by_key(
        remaining_rows,
        get_latest_values(updates, "id", columns, ["request_id"]),
        "id",
        columns,
    )


class OrderStore:
    """Order and line tables whose files are organized by order day, then by order id."""

    def __init__(self, store: Store):
        def build_patched_table(table: Table, *keys: str) -> PatchedTable:
            schema = StructType.fromDDL(f"{table.ddl}, {DAY} date")
            return PatchedTable(store, table.name, schema, DAY, keys)

        self.store = store
        self.orders = build_patched_table(FOOD_ORDERS, "id")
        self.lines = build_patched_table(ORDER_ITEMS, "order_id", "id")

    def create(self, version: str, source: Source) -> None:
        """Write the initial version from the source's orders, as is, and their lines."""
        orders = source.rows(FOOD_ORDERS).withColumn(DAY, utc_date(col("created_at")))
        order_days = orders.selectExpr("id AS order_id", DAY)
        lines = lookup(source.rows(ORDER_ITEMS), order_days, "order_id")
        self._on_both(
            lambda table: table.create(
                version, orders if table is self.orders else lines
            )
        )

    def apply(self, base_version: str, version: str, requests: DataFrame) -> DataFrame:
        """Create ``version`` by applying deduplicated updates and deletes in order.

        Returns the requests with their validation outcomes.
        """
        tasks = {
            t: partial(self._located, base_version, requests, t)
            for t in (FOOD_ORDERS, ORDER_ITEMS)
        }
        order_requests, line_requests = self.store.side_by_side(tasks).values()
        order_deletes = _get_first_deletes(order_requests)
        line_requests = _reject_after_delete(line_requests, "order_id", order_deletes)
        order_requests, line_requests = materialize_all(
            *(
                _reject_after_delete(df, "id", _get_first_deletes(df))
                for df in (order_requests, line_requests)
            )
        )

        def patch_orders() -> None:
            transform = partial(
                _apply_changes, judged=order_requests, columns=EDITABLE_COLUMNS
            )
            self.orders.patch(
                base_version, version, admission.accepted(order_requests), transform
            )

        def patch_lines() -> None:
            def transform(rows: DataFrame) -> DataFrame:
                return _apply_changes(
                    lookup(rows, deleted_order_ids, "order_id", "left_anti"),
                    line_requests,
                    ("qty",),
                )

            deleted_order_ids = order_deletes.selectExpr("id AS order_id")
            affected_rows = (
                self.lines.at(base_version).rows_for("order_id", deleted_order_ids),
                admission.accepted(line_requests),
            )
            files = materialize(
                union_all(rows.select(FILE_COLUMN) for rows in affected_rows).distinct()
            )
            self.lines.patch(base_version, version, files, transform)

        self.store.side_by_side({"orders": patch_orders, "lines": patch_lines})
        output_columns = (*APP_REQUESTS.names, DAY, "outcome", "reasons")
        return order_requests.select(*output_columns).union(
            line_requests.select(*output_columns)
        )

    def publish(self, version: str) -> None:
        """Publish ``version`` as the store's ``food_orders`` and ``order_items``."""
        self._on_both(lambda table: table.publish(version))

    def daily_totals(self, version: str, applied_requests: DataFrame) -> DataFrame:
        """Aggregate totals for each day in ``applied_requests``, reading only those days' files."""

        def read_affected_days(table: PatchedTable) -> DataFrame:
            snapshot = table.at(version)
            return snapshot.read(snapshot.files_for(DAY, applied_requests.select(DAY)))

        orders, lines = self._on_both(read_affected_days)
        facts = [
            applied_requests.select(DAY, "request_id"),
            orders.select(DAY, "id", "status"),
            lines.select(DAY, "order_id", line_amount_decimal().alias("cents")),
        ]
        agg_exprs = (
            "count(request_id) AS n_requests",
            "count(id) AS n_orders",
            "count_if(status = 'PAID') AS n_paid",
            "count(order_id) AS n_lines",
            "coalesce(bigint(sum(cents)), 0) AS revenue_cents",
        )
        return (
            union_all(facts)
            .groupBy(DAY)
            .agg(*map(expr, agg_exprs))
            .filter("n_requests > 0")
        )

    def _located(self, version: str, requests: DataFrame, table: Table) -> DataFrame:
        """Validate a table's request payloads and look up each target row's day and file."""
        updates, deletes = (
            select_requests(requests, table.name, op) for op in ("UPDATE", "DELETE")
        )
        validated = union_all(
            [_VALIDATORS[table](updates), admission.mark_all_accepted(deletes)]
        )
        validated = materialize(validated.withColumn("id", col("row_id")))
        target_table = self.orders if table is FOOD_ORDERS else self.lines
        target_rows = target_table.at(version).rows_for(
            "id", admission.accepted(validated).select("id")
        )
        with_location = lookup(
            validated,
            target_rows.select(*target_table.keys, DAY, FILE_COLUMN),
            "id",
            "left",
        )
        missing_row_check = {"id: no such row": isnull(FILE_COLUMN)}
        return materialize(
            admission.refuse(with_location, admission.MISSING, missing_row_check)
        )

    def _on_both(self, action: Callable[[PatchedTable], Result]) -> list[Result]:
        tasks = {
            table.name: partial(action, table) for table in (self.orders, self.lines)
        }
        return list(self.store.side_by_side(tasks).values())


def maintain_order_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_ends: tuple[datetime, ...] = (datetime(2025, 9, 1), datetime(2025, 9, 29)),
) -> DataFrame:
    """Apply batches of updates and deletes to orders and lines, rewriting only affected files.

    Requests are split into batches by ``sent_at`` at the ``batch_ends`` boundaries (UTC), and each
    batch is applied in order of receipt. Updates set only the fields in their payload, order
    deletes cascade to lines, and subtotals are not recomputed. A request with an invalid payload
    or no target row is rejected.

    Publishes ``food_orders`` and ``order_items`` after each batch, and quarantines the rejected
    requests. A rerun resumes from the first incomplete batch. Columns, for each batch and each day
    with an applied request: ``batch, order_day, n_requests`` and the day's totals after the batch,
    ``n_orders, n_paid, n_lines, revenue_cents``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    fingerprint = fingerprint_settings(
        source.fingerprint([FOOD_ORDERS, ORDER_ITEMS, APP_REQUESTS]), *batch_ends
    )
    batches = range(1, len(batch_ends) + 2)
    versions = [f"{fingerprint}-{number}" for number in (0, *batches)]
    past_end_flags = (
        (col("sent_at") >= timestamp_literal(end)).cast("int") for end in batch_ends
    )
    request_batch = sum(past_end_flags, lit(1))

    order_store = OrderStore(store)
    order_store.create(versions[0], source)
    for batch in batches:
        if store.is_stamped(f"changed_days/batch-{batch}", fingerprint):
            continue
        with scratch_scope(spark):
            requests = source.rows(APP_REQUESTS).filter(request_batch == batch)
            validated = order_store.apply(
                versions[batch - 1], versions[batch], requests
            )
            order_store.publish(versions[batch])
            daily_totals = order_store.daily_totals(
                versions[batch], admission.accepted(validated)
            )
            store.write_all(
                {
                    f"changed_days/batch-{batch}": daily_totals.select(
                        lit(batch).alias("batch"), "*"
                    ),
                    get_quarantine_name(f"batch-{batch}"): get_rejected_requests(
                        validated
                    ),
                }
            )
        store.stamp(f"changed_days/batch-{batch}", fingerprint)
    # Republish, since another job may have overwritten one of the tables after the last batch.
    order_store.publish(versions[-1])
    return union_all(store.read(f"changed_days/batch-{batch}") for batch in batches)
