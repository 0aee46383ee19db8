"""In-memory reference implementation that replays the back-office request log sequentially."""

from mortise.plans.replay.office_steps import (
    INSERT_PAYLOADS,
    PARENTS,
    TABLES,
    UPDATE_PAYLOADS,
)
from mortise.schemas.restaurant import FOOD_ORDERS, ORDER_ITEMS, RESTAURANT_TABLES
from mortise.schemas.tables import TimeDefault, OnDelete, Table
from tests.support.serial_replay import RequestRejected, parse_payload

_SUPPORTED_OPERATIONS = {
    "INSERT": INSERT_PAYLOADS,
    "UPDATE": UPDATE_PAYLOADS,
    "DELETE": (*PARENTS, ORDER_ITEMS),
    "REKEY": PARENTS,
}


def _require(condition: object, outcome: str) -> None:
    if not condition:
        raise RequestRejected(outcome)


def _require_unsigned(values: dict) -> None:
    for name, value in values.items():
        if value is not None and (name == "id" or name.endswith(("_id", "_cents"))):
            _require(
                0 <= value < (2**32 if name.endswith("_cents") else 2**63), "invalid"
            )


def _sum_line_amounts(line_items: list[dict]) -> int:
    amounts = [line["qty"] * line["unit_price_cents"] for line in line_items]
    _require(min(amounts, default=0) >= 0 and sum(amounts) < 2**32, "overflow")
    return sum(amounts)


class SerialOfficeReplay:
    """Replay a log into ``rows`` (by table name and ID) and ``results`` (in the job's format)."""

    def __init__(self, tables: dict[str, list[dict]], log: list[dict]):
        self.rows = {
            t.name: {row["id"]: dict(row) for row in tables[t.name]} for t in TABLES
        }
        self.counters = {
            table: max(self.rows[table.name], default=0) for table in TABLES
        }
        self.results = []
        for request_id, request in sorted(
            {entry["request_id"]: entry for entry in log}.items()
        ):
            request = {"row_id": None, "new_id": None, **request}
            target_tables = [
                t
                for t in _SUPPORTED_OPERATIONS.get(request["op"], ())
                if t.name == request["target"]
            ]
            try:
                _require(target_tables, "invalid")
                result_fields = getattr(self, f"_{request['op'].lower()}")(
                    target_tables[0], request
                )
                self.results.append((request_id, "applied", *result_fields))
            except RequestRejected as error:
                self.results.append((request_id, str(error), None, None, None))

    def _draw(self, table: Table) -> int:
        self.counters[table] += 1
        return self.counters[table]

    def _store(self, table: Table, row: dict) -> None:
        self.rows[table.name][row["id"]] = row
        if table in RESTAURANT_TABLES:
            self.counters[table] = max(self.counters[table], row["id"])

    def _children(self, parent: Table, key: int) -> list[tuple]:
        return [
            (table, row, fk)
            for table in TABLES
            for fk in table.foreign_keys
            if fk.parent is parent
            for row in self.rows[table.name].values()
            if row[fk.column] == key
        ]

    def _subtotal(self, table: Table, row: dict) -> int | None:
        if table is not ORDER_ITEMS:
            return None
        return self.rows["food_orders"][row["order_id"]]["subtotal_cents"]

    def _existing(self, table: Table, request: dict) -> dict:
        _require(request["row_id"] in self.rows[table.name], "missing")
        return self.rows[table.name][request["row_id"]]

    def _insert(self, table: Table, request: dict) -> tuple:
        time_defaults = {
            TimeDefault.NOW: request["sent_at"],
            TimeDefault.TODAY: request["sent_at"].date(),
        }
        row = {
            column.name: time_defaults.get(column.default, column.default)
            for column in table.columns
        }
        row |= parse_payload(request, INSERT_PAYLOADS[table]) | {
            "id": request["row_id"]
        }
        items = row.pop("items", [])
        for values in [row, *items] if table in RESTAURANT_TABLES else []:
            _require_unsigned(values)
        if row["id"] is None:
            row["id"] = self._draw(table)
        for item in items:
            item |= {"id": self._draw(ORDER_ITEMS), "order_id": row["id"]}
            item["sent_at"] = request["sent_at"]
        if table.name == "enrollments":
            students = self.rows["students"].values()
            student_ids = [
                student["id"]
                for student in students
                if student["student_no"] == row["student_no"]
            ]
            _require(student_ids, "orphan")
            (row["student_id"],) = student_ids

        for fk in table.foreign_keys:
            parent_rows = self.rows[fk.parent.name]
            _require(row[fk.column] is None or row[fk.column] in parent_rows, "orphan")
        _require(
            all(item["menu_item_id"] in self.rows["menu_items"] for item in items),
            "orphan",
        )
        _require(row["id"] not in self.rows[table.name], "duplicate")
        for first_column, *other_columns in table.unique:
            for existing_row in self.rows[table.name].values():
                if (
                    row[first_column] is not None
                    and existing_row[first_column] == row[first_column]
                ):
                    _require(
                        any(row[name] != existing_row[name] for name in other_columns),
                        "duplicate",
                    )
        _require(
            len({item["menu_item_id"] for item in items}) == len(items), "duplicate"
        )

        if table is FOOD_ORDERS:
            row["subtotal_cents"] = _sum_line_amounts(items)
        elif table is ORDER_ITEMS:
            existing_items = [
                line for _, line, _ in self._children(FOOD_ORDERS, row["order_id"])
            ]
            self.rows["food_orders"][row["order_id"]]["subtotal_cents"] = (
                _sum_line_amounts([*existing_items, row])
            )
        self._store(table, row)
        for item in items:
            self._store(ORDER_ITEMS, item)
        return row["id"], self._subtotal(table, row), None

    def _update(self, table: Table, request: dict) -> tuple:
        values = parse_payload(request, UPDATE_PAYLOADS[table])
        row = self._existing(table, request)
        row |= values
        return None, self._subtotal(table, row), None

    def _delete(self, table: Table, request: dict) -> tuple:
        row = self._existing(table, request)
        children = self._children(table, row["id"])
        _require(
            all(fk.on_delete is not OnDelete.RESTRICT for *_, fk in children), "blocked"
        )
        del self.rows[table.name][row["id"]]
        for child_table, child, fk in children:
            if fk.on_delete is OnDelete.SET_NULL:
                child[fk.column] = None
            else:
                del self.rows[child_table.name][child["id"]]
        return None, self._subtotal(table, row), len(children)

    def _rekey(self, table: Table, request: dict) -> tuple:
        old_id = request["row_id"]
        new_id = request["new_id"]
        _require(
            new_id is not None and (new_id >= 0 or table not in RESTAURANT_TABLES),
            "invalid",
        )
        self._existing(table, request)
        if old_id == new_id:
            return None, None, 0
        _require(new_id not in self.rows[table.name], "duplicate")
        self._store(table, self.rows[table.name].pop(old_id) | {"id": new_id})
        children = self._children(table, old_id)
        for _, child, fk in children:
            child[fk.column] = new_id
        return None, None, len(children)
