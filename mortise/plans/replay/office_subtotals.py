"""Enforce the subtotal rule in a serial replay, where order lines are also updated and deleted.

Inserting a line sets its order's subtotal to the total of all its lines, and fails if any line
is negative or the total overflows. Updates and deletes change that total, but not the subtotal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from mortise.functions.money import line_amount_decimal
from mortise.operators.joins import flag_matches, lookup, union_all
from mortise.operators.ledger import find_over_limit_additions, with_running_totals
from mortise.operators.ordering import running_max
from mortise.operators.serial import cells
from mortise.operators.serial.census import SNAPSHOT_TIME
from mortise.operators.serial.replay import APPLIED, SerialReplay
from mortise.plans.restaurant.lines import OVERFLOW
from mortise.schemas.restaurant import FOOD_ORDERS, MAX_CENTS, ORDER_ITEMS
from mortise.sources.scratch import materialize


class OrderLedger:
    """Ledger of the orders a replay can affect, with orders as accounts and lines as items."""

    def __init__(self, replay: SerialReplay):
        lines = replay.db[ORDER_ITEMS]
        referenced_ids = replay.named_ids[ORDER_ITEMS]
        order_ids = lines.join(referenced_ids, "id", "left_semi").select("order_id")
        order_ids = materialize(
            order_ids.union(replay.named_ids[FOOD_ORDERS]).distinct()
        )
        self._orders = replay.db[FOOD_ORDERS].join(
            order_ids.toDF("id"), "id", "left_semi"
        )

        # Lines that no request references never change, so aggregate them into one item per order.
        account = cells.slot(FOOD_ORDERS, "order_id")
        item = when(col("named"), cells.slot(ORDER_ITEMS, "id")).otherwise("others")
        self._stored = materialize(
            flag_matches(
                lookup(lines, order_ids, "order_id", "left_semi"),
                "id",
                referenced_ids,
                "named",
            )
            .groupBy(account.alias("account"), item.alias("item"), "named")
            .agg(
                F.sum(line_amount_decimal()).alias("amount"),
                F.max("unit_price_cents").alias("price"),
            )
        )

    def _entries(self, outcomes: DataFrame) -> DataFrame:
        """Build ledger entries, keeping a rejected line's changes unbooked in case it later fits."""
        steps = outcomes.filter(col("target") == ORDER_ITEMS.name).selectExpr(
            "at",
            "meant AS item",
            "parents[0] AS account",
            "coalesce(qty, 0) AS qty",
            "unit_price_cents AS price",
            "op = 'INSERT' AS adds",
            "applied AS booked",
            f"outcome IN ('{APPLIED}', '{OVERFLOW}') AS eligible",
        )
        inserts = steps.filter("adds AND account IS NOT NULL")
        items = union_all([self._stored.filter("named"), inserts]).select(
            "item", "account", "price"
        )
        changes = lookup(
            steps.filter("NOT adds").drop("account", "price"), items, "item"
        )
        log_entries = inserts.unionByName(changes).withColumn(
            "amount", line_amount_decimal("qty", "price")
        )
        opening_balances = self._stored.selectExpr(
            "account",
            "item",
            "amount",
            f"{SNAPSHOT_TIME}L AS at",
            "false adds",
            "true booked",
        )
        return union_all([opening_balances, log_entries.drop("qty", "price")])

    def objections(self, tentative_outcomes: DataFrame) -> DataFrame:
        """Return the line inserts that violate the subtotal rule. Used as the replay's trigger."""
        over_limit = find_over_limit_additions(
            self._entries(tentative_outcomes), MAX_CENTS
        )
        return over_limit.withColumn("objection", lit(OVERFLOW))

    def subtotals(self, outcomes: DataFrame) -> DataFrame:
        """Return ``(account, at, subtotal_cents)``, as stored just after each applied line step."""
        totals = with_running_totals(
            materialize(self._entries(outcomes.filter("applied"))), MAX_CENTS
        )
        snapshot = self._orders.select(
            cells.slot(FOOD_ORDERS, "id").alias("account"),
            lit(SNAPSHOT_TIME).alias("at"),
            lit(True).alias("adds"),
            col("subtotal_cents").alias("total"),
        )
        after_snapshot = col("at") > SNAPSHOT_TIME
        timeline = (
            totals.filter(after_snapshot).select(*snapshot.columns).union(snapshot)
        )
        refresh = when(col("adds"), struct("at", "total"))
        latest = running_max(timeline, "refresh", refresh, ["account"], ["at"]).filter(
            after_snapshot
        )
        return latest.selectExpr("account", "at", "refresh.total AS subtotal_cents")
