"""Validate back-office requests individually and convert them into serial replay steps."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    size,
    transform,
    when,
)

from mortise.functions.money import line_amount_decimal
from mortise.operators import admission
from mortise.operators.constraints import value_rules
from mortise.operators.joins import union_all
from mortise.operators.keys import assign_ids
from mortise.operators.serial import cells
from mortise.plans.restaurant.changes import screen_order_edits
from mortise.plans.restaurant.inserts import explode_order_items
from mortise.plans.restaurant.lines import OVERFLOW
from mortise.plans.writing import screen_inserts
from mortise.schemas import campus, restaurant
from mortise.schemas.campus import ENROLLMENTS, STUDENTS
from mortise.schemas.documents import payload_fields
from mortise.schemas.restaurant import FOOD_ORDERS, MAX_CENTS, MENU_ITEMS, ORDER_ITEMS
from mortise.schemas.tables import Table
from mortise.session import run_in_parallel
from mortise.sources.scratch import materialize
from mortise.sources.source import select_requests

TABLES = restaurant.RESTAURANT_TABLES + campus.CAMPUS_TABLES
PARENTS = tuple(
    dict.fromkeys(fk.parent for table in TABLES for fk in table.foreign_keys)
)

INSERT_PAYLOADS = {
    restaurant.DINERS: restaurant.NEW_DINER,
    restaurant.RESERVATIONS: restaurant.NEW_RESERVATION,
    FOOD_ORDERS: restaurant.NEW_ORDER,
    ORDER_ITEMS: payload_fields(
        ORDER_ITEMS, "order_id", "menu_item_id", "qty", "unit_price_cents"
    ),
    campus.INSTRUCTORS: campus.NEW_INSTRUCTOR,
    STUDENTS: campus.NEW_STUDENT,
    campus.SECTIONS: campus.NEW_SECTION,
    ENROLLMENTS: campus.NEW_ENROLLMENT,
}
UPDATE_PAYLOADS = {
    FOOD_ORDERS: restaurant.ORDER_EDIT,
    ORDER_ITEMS: restaurant.LINE_EDIT,
    ENROLLMENTS: payload_fields(ENROLLMENTS, "grade"),
}

# A step is either the request itself or one of an order's items, with `place` starting at 0.
STEP_KEY = ["request_id", "place"]
REQUEST_STEP_POSITION = -1

_ITEM_RULES = {
    "menu_item_id: unsigned": "array_min(items.menu_item_id) < 0",
    "unit_price_cents: unsigned": (
        f"exists(items.unit_price_cents, cents -> cents NOT BETWEEN 0 AND {MAX_CENTS})"
    ),
}


def _validate_insert(requests: DataFrame, table: Table) -> DataFrame:
    inserts = select_requests(requests, table.name, "INSERT")
    validated = screen_inserts(inserts, table, INSERT_PAYLOADS[table]).withColumn(
        "id", col("row_id")
    )
    violations = {
        f"{rule.column}: {rule.name}": rule.broken for rule in value_rules(table)
    }
    if table is FOOD_ORDERS:
        violations |= {
            reason: expr(condition) for reason, condition in _ITEM_RULES.items()
        }
    return materialize(
        admission.refuse(validated, admission.INVALID, violations).drop("payload")
    )


def _validate_update(requests: DataFrame, table: Table) -> DataFrame:
    updates = select_requests(requests, table.name, "UPDATE")
    if table is FOOD_ORDERS:
        return materialize(screen_order_edits(updates).drop("payload"))
    return materialize(
        admission.judge_payloads(updates, UPDATE_PAYLOADS[table]).drop("payload")
    )


def _validate_key_requests(requests: DataFrame) -> DataFrame:
    def targets(*tables: Table) -> Column:
        return col("target").isin([table.name for table in tables])

    is_rekey = col("op") == "REKEY"
    is_supported = is_rekey & targets(*PARENTS) | (col("op") == "DELETE") & targets(
        *PARENTS, ORDER_ITEMS
    )
    key_requests = requests.filter(is_supported).withColumn(
        "new_id", when(is_rekey, col("new_id"))
    )
    has_unsigned_key = targets(
        *(table for table in PARENTS if table.column(table.key).unsigned_bits)
    )
    violations = {
        "id: required": is_rekey & isnull("new_id"),
        "id: unsigned": has_unsigned_key & (col("new_id") < 0),
    }
    return admission.refuse(
        admission.mark_all_accepted(key_requests), admission.INVALID, violations
    )


def _item_rejection_outcome() -> Column:
    amounts = transform(
        "items", lambda item: line_amount_decimal(item.qty, item.unit_price_cents)
    )
    total = aggregate(
        amounts, lit(0).cast("decimal(38,0)"), lambda acc, cents: acc + cents
    )
    has_duplicate_item = array_size(array_distinct("items.menu_item_id")) < array_size(
        "items"
    )
    out_of_range = (array_min(amounts) < 0) | (total > MAX_CENTS)
    return when(has_duplicate_item, admission.DUPLICATE).when(out_of_range, OVERFLOW)


def _build_insert_steps(table: Table, df: DataFrame, **overrides: Column) -> DataFrame:
    columns = {
        "target": lit(table.name),
        "op": lit("INSERT"),
        "refs": cells.references(table),
        "claims": cells.claims(table),
        **overrides,
    }
    amount_columns = ["qty", "unit_price_cents"] if table is ORDER_ITEMS else []
    return df.withColumns(columns).select(*STEP_KEY, "id", *columns, *amount_columns)


class OfficeRequests:
    """Deduplicated requests validated against all row-level rules, and their replay ``steps``."""

    def __init__(self, requests: DataFrame):
        requests = requests.withColumn("place", lit(REQUEST_STEP_POSITION))
        validators = {(table, "INSERT"): _validate_insert for table in INSERT_PAYLOADS}
        validators |= {(table, "UPDATE"): _validate_update for table in UPDATE_PAYLOADS}
        tasks = {
            key: partial(validate, requests, key[0])
            for key, validate in validators.items()
        }
        self._judged = run_in_parallel(requests.sparkSession, tasks)
        self._key_requests = _validate_key_requests(requests)
        self.steps = self._numbered_steps()

    def screened(self) -> DataFrame:
        """Return ``(request_id, outcome, reasons)`` for each request of a supported type."""
        dfs = (*self._judged.values(), self._key_requests)
        return union_all(df.select("request_id", "outcome", "reasons") for df in dfs)

    def valid(self, table: Table, op: str) -> DataFrame:
        """Return a table's valid inserts or updates, with their payloads as columns."""
        return admission.accepted(self._judged[table, op])

    def _items(self) -> DataFrame:
        null_ids = dict.fromkeys(["id", "order_id"], lit(None).cast("bigint"))
        return explode_order_items(self.valid(FOOD_ORDERS, "INSERT")).withColumns(
            null_ids
        )

    def new_rows(self, table: Table) -> DataFrame:
        """Return the rows that the table's insert steps would add, keyed by ``STEP_KEY``."""
        dfs = [
            self.valid(table, "INSERT"),
            *([self._items()] if table is ORDER_ITEMS else []),
        ]
        return union_all(df.select(*STEP_KEY, *table.names) for df in dfs)

    def _numbered_steps(self) -> DataFrame:
        """Return the steps of all valid requests, numbered in arrival order.

        An order's step references its menu items and fails if any item is invalid. The items follow
        as separate steps that look up the order by a synthetic key unique to the request.
        """
        request_key = concat(lit("request#"), "request_id")
        menu_item_refs = transform(
            "items",
            lambda item: cells.reference(cells.slot(MENU_ITEMS, item.menu_item_id)),
        )
        student_key = cells.serialize_unique_key(STUDENTS, ["student_no"])
        overrides = {
            FOOD_ORDERS: {
                "refs": concat(
                    cells.references(FOOD_ORDERS), coalesce(menu_item_refs, array())
                ),
                "claims": cells.claims(
                    FOOD_ORDERS, when(size("items") > 0, request_key)
                ),
                "flaw": _item_rejection_outcome(),
            },
            ENROLLMENTS: {
                "refs": cells.references(ENROLLMENTS, student_id=student_key)
            },
        }
        inserts = [
            _build_insert_steps(
                table, self.valid(table, "INSERT"), **overrides.get(table, {})
            )
            for table in INSERT_PAYLOADS
        ]
        order_item_refs = cells.references(ORDER_ITEMS, order_id=request_key)
        inserts.append(
            _build_insert_steps(ORDER_ITEMS, self._items(), refs=order_item_refs)
        )

        step_columns = (*STEP_KEY, "target", "op", "row_id AS id")
        changes = [
            self.valid(table, "UPDATE").selectExpr(
                *step_columns, *["qty"] * (table is ORDER_ITEMS)
            )
            for table in UPDATE_PAYLOADS
        ]
        changes.append(
            admission.accepted(self._key_requests).selectExpr(*step_columns, "new_id")
        )
        return assign_ids(materialize(union_all(inserts + changes)), 0, STEP_KEY, "at")
