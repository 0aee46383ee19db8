"""Reference implementation that replays the write log serially against in-memory dicts."""

import json
import re
import unicodedata
from collections import defaultdict
from datetime import date, datetime

from mortise.schemas import campus, estate, restaurant
from mortise.schemas.documents import Field, FieldType
from mortise.schemas.tables import TimeDefault, OnDelete, Table
from tests.support.inputs import TABLES

_PAYLOADS = {
    "diners INSERT": restaurant.NEW_DINER,
    "reservations INSERT": restaurant.NEW_RESERVATION,
    "food_orders INSERT": restaurant.NEW_ORDER,
    "food_orders UPDATE": restaurant.ORDER_EDIT,
    "order_items UPDATE": restaurant.LINE_EDIT,
    "departments INSERT": campus.NEW_DEPARTMENT,
    "instructors INSERT": campus.NEW_INSTRUCTOR,
    "students INSERT": campus.NEW_STUDENT,
    "sections INSERT": campus.NEW_SECTION,
    "enrollments INSERT": campus.NEW_ENROLLMENT,
    "enrollments UPDATE": campus.GRADE_POSTING,
    "listings UPDATE": estate.LISTING_EDIT,
    **{
        f"{collection.name} INSERT": collection.fields
        for collection in estate.COLLECTIONS
    },
}
_COLLECTIONS = {collection.name: collection for collection in estate.COLLECTIONS}
_TYPE_PARSERS = {
    FieldType.STRING: (r"(?s).*", str),
    FieldType.OBJECT_ID: ("[0-9a-f]{24}", str),
    FieldType.INSTANT: (
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?Z",
        datetime.fromisoformat,
    ),
    FieldType.WALL_TIME: (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat),
    FieldType.DAY: (r"\d{4}-\d\d-\d\d", date.fromisoformat),
}


class RequestRejected(Exception):
    """Raised when a request is rejected. The message is the request's outcome."""


def _require(condition: object, outcome: str = "invalid") -> None:
    if not condition:
        raise RequestRejected(outcome)


def _read(value: object, field: Field) -> object:
    if value is None:
        _require(field.nullable)
    elif field.kind is FieldType.OBJECT:
        _require(
            type(value) is dict
            and all(f.optional or f.name in value for f in field.fields)
        )
        value = {
            f.name: _read(value[f.name], f) for f in field.fields if f.name in value
        }
    elif field.kind is FieldType.ARRAY:
        _require(type(value) is list and field.size in (None, len(value)))
        value = [_read(item, field.item) for item in value]
        _require(not field.lon_lat or abs(value[0]) <= 180 and abs(value[1]) <= 90)
    elif field.kind in _TYPE_PARSERS:
        pattern, parser = _TYPE_PARSERS[field.kind]
        _require(type(value) is str and re.fullmatch(pattern, value))
        _require(
            value in (field.one_of or [value]) and len(value) >= (field.min_length or 0)
        )
        _require(re.search(field.pattern or "", value))
        try:
            value = parser(value)
        except ValueError:
            raise RequestRejected("invalid") from None
    else:
        bits = {
            FieldType.INT: 31,
            FieldType.LONG: 63,
            FieldType.LONG_OR_DOUBLE: 63,
        }.get(field.kind)
        is_valid_int = bits and type(value) is int and -(2**bits) <= value < 2**bits
        _require(
            is_valid_int
            or type(value) is float
            and field.kind not in (FieldType.INT, FieldType.LONG)
        )
        _require(field.minimum is None or value >= field.minimum)
    return value


def _parse_request(request: dict) -> dict:
    return parse_payload(request, _PAYLOADS[f"{request['target']} {request['op']}"])


def parse_payload(request: dict, fields: tuple[Field, ...]) -> dict:
    """Parse and validate a request's payload. Cross-row constraints are not checked."""
    target, op = request["target"], request["op"]
    try:
        document = json.loads(request["payload"] or "")
    except ValueError:
        document = None
    is_document_insert = target in _COLLECTIONS and op == "INSERT"
    _require(type(document) is dict, "malformed" if is_document_insert else "invalid")
    values = _read(document, Field("$", FieldType.OBJECT, fields=fields))
    for column in TABLES[target].columns if target in TABLES else ():
        value = values.get(column.name)
        if value is not None and column.one_of:
            decomposed = unicodedata.normalize("NFD", value.upper())
            values[column.name] = "".join(
                c for c in decomposed if not unicodedata.combining(c)
            )
            _require(values[column.name] in column.one_of)
        elif value is not None:
            _require(column.max_length is None or len(value) <= column.max_length)
            _require(column.minimum is None or value >= column.minimum)
    return values


class SerialReplay:
    """Replay ``tables["app_requests"]`` to populate ``rows`` (by table and key) and ``outcomes``."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.rows = defaultdict(dict)
        for name, rows in tables.items():
            table = TABLES[name]
            self.rows[name] = {
                row[table.key]: dict.fromkeys(table.names) | row for row in rows
            }
        write_log = [
            row
            for _, row in sorted(self.rows.pop("app_requests").items())
            if row["op"] != "FIND"
        ]
        self.last_ids = {name: max(self.rows[name], default=0) for name in TABLES}
        self.unowned_lines = {
            key
            for key, line in self.rows["order_items"].items()
            if line["order_id"] not in self.rows["food_orders"]
        }
        self.outcomes = {}

        statements = defaultdict(list)
        for request in write_log:
            is_batch = (request["target"], request["op"]) == ("reservations", "INSERT")
            group_id = request["statement_id" if is_batch else "request_id"]
            statements[is_batch, group_id].append(request)
        self._number_reservations(
            [rows for (is_batch, _), rows in statements.items() if is_batch]
        )
        for statement in sorted(
            statements.values(), key=lambda rows: rows[-1]["request_id"]
        ):
            if statement[0]["request_id"] not in self.outcomes:
                self._run(statement)

    def _attempt(self, statement: list[dict], action) -> bool:
        failures = {}
        for request in statement:
            try:
                action(request)
            except RequestRejected as exc:
                failures[request["request_id"]] = str(exc)
        if failures:
            self.outcomes |= {
                row["request_id"]: "rolled_back" for row in statement
            } | failures
        return not failures

    def _number_reservations(self, statements: list[list[dict]]) -> None:
        valid = [
            row
            for rows in statements
            if self._attempt(rows, _parse_request)
            for row in rows
        ]
        for request in sorted(valid, key=lambda row: row["request_id"]):
            request["row_id"] = self._next_id("reservations")

    def _run(self, statement: list[dict]) -> None:
        if self._attempt(statement, getattr(self, f"_{statement[0]['op'].lower()}")):
            self.outcomes |= {
                request["request_id"]: "accepted" for request in statement
            }
        elif statement[0]["target"] == "reservations":
            for request in statement:
                self.rows["reservations"].pop(request["row_id"], None)

    def _next_id(self, table_name: str) -> int:
        self.last_ids[table_name] += 1
        return self.last_ids[table_name]

    def _children(self, parent_name: str, key: int) -> list[tuple[str, dict, object]]:
        return [
            (table.name, row, fk)
            for table in TABLES.values()
            for fk in table.foreign_keys
            if fk.parent.name == parent_name
            for row in self.rows[table.name].values()
            if row[fk.column] == key
        ]

    def _require_fit(self, table: Table, row: dict) -> None:
        for fk in table.foreign_keys:
            is_allowed_null = (
                row[fk.column] is None and table.column(fk.column).nullable
            )
            _require(
                is_allowed_null or row[fk.column] in self.rows[fk.parent.name], "orphan"
            )
        self._require_unique(table.name, row, [("id",), *table.unique])

    def _require_unique(
        self, target: str, row: dict, unique_keys: list[tuple[str, ...]]
    ) -> None:
        for key in unique_keys:
            for existing in self.rows[target].values():
                _require(
                    any(row[c] is None or row[c] != existing[c] for c in key),
                    "duplicate",
                )

    def _insert(self, request: dict) -> None:
        target = request["target"]
        values = _parse_request(request)
        if target in _COLLECTIONS:
            values.setdefault("_id", f"ff{request['request_id']:022x}")
            self._require_unique(target, values, _COLLECTIONS[target].unique)
            self.rows[target][values["_id"]] = values
            return

        items = values.pop("items", [])
        if target == "food_orders":
            line_totals = [item["qty"] * item["unit_price_cents"] for item in items]
            cents = [
                sum(line_totals),
                *line_totals,
                *(item["unit_price_cents"] for item in items),
            ]
            _require(all(0 <= amount < 2**32 for amount in cents))
            _require(len({item["menu_item_id"] for item in items}) == len(items))
            values["subtotal_cents"] = sum(line_totals)
        if target == "enrollments":
            student_no = values.pop("student_no")
            matching_ids = (
                key
                for key, row in self.rows["students"].items()
                if row["student_no"] == student_no
            )
            values["student_id"] = min(matching_ids, default=None)

        time_defaults = {
            TimeDefault.NOW: request["sent_at"],
            TimeDefault.TODAY: request["sent_at"].date(),
        }
        row = {
            c.name: time_defaults.get(c.default, c.default)
            for c in TABLES[target].columns
        } | values
        has_id = target in ("departments", "instructors", "reservations")
        row["id"] = request["row_id"] if has_id else self._next_id(target)
        _require(row["id"] is not None)
        lines = [
            {
                **item,
                "id": self._next_id("order_items"),
                "order_id": row["id"],
                "sent_at": time_defaults[TimeDefault.NOW],
            }
            for item in items
        ]
        _require(
            all(line["menu_item_id"] in self.rows["menu_items"] for line in lines),
            "orphan",
        )
        self._require_fit(TABLES[target], row)
        self.rows[target][row["id"]] = row
        self.rows["order_items"] |= {line["id"]: line for line in lines}

    def _update(self, request: dict) -> None:
        values = _parse_request(request)
        row = self.rows[request["target"]].get(values.get("_id", request["row_id"]))
        _require(row, "missing")
        row |= values
        if request["target"] == "listings":
            row["edit_times"] = [*row.get("edit_times", []), request["sent_at"]]
            row["updated_at"] = max(row["edit_times"])

    def _delete(self, request: dict) -> None:
        target, key = request["target"], request["row_id"]
        _require(key in self.rows[target], "missing")
        children = self._children(target, key)
        _require(
            all(fk.on_delete is not OnDelete.RESTRICT for *_, fk in children), "blocked"
        )
        del self.rows[target][key]
        for child_table, row, fk in children:
            if fk.on_delete is OnDelete.SET_NULL:
                row[fk.column] = None
            elif child_table != "order_items" or row["id"] not in self.unowned_lines:
                del self.rows[child_table][row["id"]]

    def _rekey(self, request: dict) -> None:
        target = request["target"]
        old_id = request["row_id"]
        new_id = request["new_id"]
        _require(new_id is not None and (new_id >= 0 or target != "diners"))
        _require(old_id in self.rows[target], "missing")
        _require(new_id not in self.rows[target], "duplicate")
        self.rows[target][new_id] = self.rows[target].pop(old_id) | {"id": new_id}
        for _, row, fk in self._children(target, old_id):
            row[fk.column] = new_id
