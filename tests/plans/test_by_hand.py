"""Test report and audit jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime
from math import radians

import pytest

from mortise.jobs import get_all_jobs
from tests.support.documents import (
    ABSENT,
    make_appointment,
    make_inquiry,
    make_listing,
    point,
    stored_listing,
    user,
)
from tests.support.frames import assert_same_rows, collect_tuples
from tests.support.inputs import NOON, hours, make_input, oid, make_request

AUGUST = date(2025, 8, 1)
SEPTEMBER = date(2025, 9, 1)


def make_numbered_requests(*specs: tuple) -> list[dict]:
    """Build requests with IDs from 1 out of ``(kind, payload[, hours after noon])`` tuples."""
    return [
        make_request(
            request_id, kind, payload, sent_at=hours(offset[0] if offset else 0)
        )
        for request_id, (kind, payload, *offset) in enumerate(specs, 1)
    ]


def at(hour: int) -> str:
    return f"2025-08-01T{hour:02d}:00:00Z"


def make_request_table(kind: str, *payloads: dict | str) -> dict[str, list[dict]]:
    return {
        "app_requests": make_numbered_requests(
            *((kind, payload) for payload in payloads)
        )
    }


def make_find_requests(table: str, *keys: int | None) -> list[dict]:
    return [
        make_request(request_id, f"{table} FIND", row_id=key)
        for request_id, key in enumerate(keys)
    ]


def arc_length_metres(degrees: float) -> float:
    """Return the length of an arc along the equator or a meridian."""
    return 6_378_100 * radians(degrees)


JULY_1 = datetime(2025, 7, 1)
SEPTEMBER_1 = datetime(2025, 9, 1)
ENROLLMENT_ROWS = [
    (1, 5, 8, None),
    *[(2, 5, 8, SEPTEMBER, "A")] * 2,
    (3, 5, 9, AUGUST),
    (4, 6, 8, AUGUST),
]
ORDER_TABLES = {
    "menu_items": [(1, "A", "main"), (2, "B", "MÁIN"), (3, "C", None)],
    "food_orders": [
        (1, 1, 1, "paid", 0, NOON),
        (2, 1, 1, "OPEN", None, hours(31 * 24)),
        (3, 1, 1, "PAID", 7, None),
    ],
    "order_items": [
        *[(1, 1, 1, 2, 100, NOON)] * 2,
        (2, 1, 2, 1, 50, NOON),
        (3, 1, 2, None, 50, NOON),
        (4, 2, 3, -1, 30, NOON),
        (5, 9, 1, 1, 999, NOON),
    ],
}

# Job name -> (input tables, expected rows).
CASES = {
    "revenue_rollup": (
        ORDER_TABLES,
        [
            (0, AUGUST, "MAIN", 1, 1, 200, 200),
            (0, AUGUST, "MAIN", 2, 1, 50, 50),
            (0, SEPTEMBER, None, 3, 1, -30, 0),
            (1, AUGUST, "MAIN", None, 1, 250, 250),
            (1, SEPTEMBER, None, None, 1, -30, 0),
            (2, AUGUST, None, None, 1, 250, 250),
            (2, SEPTEMBER, None, None, 1, -30, 0),
            (3, None, None, None, 2, 220, 250),
        ],
    ),
    "reconcile_order_subtotals": (
        ORDER_TABLES,
        [(1, 3, 0, 250, -250), (2, 1, None, -30, None), (3, 0, 7, 0, 7)],
    ),
    "section_fill": (
        {
            "sections": [
                (1, 1, 5, "A", None, 2),
                (2, 1, 5, "B", None, 0),
                (3, 1, 6, "C", None, 4),
            ],
            "enrollments": [
                (1, 1, 1),
                (2, 1, 1),
                (3, 2, 1),
                (4, 3, 1),
                (5, None, 1),
                (6, 1, 2),
            ],
        },
        [(1, 5, 2, 3, 1.5, 1), (2, 5, 0, 1, None, None), (3, 6, 4, 0, 0.0, 0)],
    ),
    "student_credit_progress": (
        {
            "students": [(1,)],
            "terms": [
                (1, "Undated", None),
                (2, "Late", SEPTEMBER),
                (3, "Early", AUGUST),
            ],
            "courses": [(1, 1, "A", "A", 3), (2, 1, "B", "B", None)],
            "sections": [(1, 1, 1), (2, 2, 2), (3, 1, 3), (4, 1, 3), (5, 9, 3)],
            "enrollments": [*((n, 1, n) for n in range(1, 6)), (6, 1, 3), (7, 2, 1)],
        },
        [(1, 3, "Early", 6, 6), (1, 2, "Late", 0, 6), (1, 1, "Undated", 3, 9)],
    ),
    "publish_transcripts": (
        {
            "students": [(1,), (2,), (3,), (4,)],
            "terms": [(1, "Late", SEPTEMBER), (2, "Early", AUGUST)],
            "courses": [(1, 1, "A", "A", 3), (2, 1, "B", "B", 0)],
            "sections": [(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 1, 2)],
            "enrollments": [
                (1, 1, 1, None, " b+"),
                (2, 1, 2, None, "B-"),
                (3, 1, 4, None, "F"),
                (4, 2, 1, None, "B"),
                (5, 2, 1, None, "A"),
                (6, 3, 1, None, "D+"),
                (7, 4, 1, None, "F+"),
                (8, 4, 3, None, "A"),
                (9, 4, 4, None, "A+"),
            ],
        },
        [
            (1, 1, 6, 3.0, 2.0, 1),
            (2, 1, 3, 3.0, 3.0, 1),
            (3, 1, 3, 1.3, 1.3, 3),
            (4, 1, 0, None, 4.0, None),
            (1, 2, 3, 0.0, 0.0, 2),
            (4, 2, 3, 4.0, 4.0, 1),
        ],
    ),
    "timetable_clashes": (
        {
            "sections": [
                (1, 1, 1, "A", 7, 9, "Mon/Wed/Mon 10:30-13:15", "R1"),
                (2, 1, 1, "A", 7, 9, " wed/MON/Fri 09:00-11:00 ", "r1"),
                (3, 1, 1, "A", None, 9, "Wed 11:00-12:00", "R1"),
                (4, 1, 2, "A", 7, 9, "Wed 11:00-12:00", " Online"),
                (5, 1, 2, "A", None, 9, "Wed 11:00-12:00", " Online"),
                (6, 1, 1, "A", 7, 9, "Wed 12:00-11:00", "R1"),
                (7, 1, 1, "A", 7, 9, "Wed 11:00-24:00", "R1"),
            ],
            "enrollments": [(1, 8, 2), (2, 8, 3), (3, 8, 4), (4, 8, 5), (5, 8, 5)],
        },
        [
            ("instructor", "7", 1, 2, 1, 60),
            ("room", "R1", 1, 3, 1, 60),
            ("student", "8", 4, 5, 2, 60),
        ],
    ),
    "listing_lead_funnel": (
        {
            "listings": [stored_listing(1), stored_listing(2)],
            "app_requests": make_numbered_requests(
                ("inquiries INSERT", make_inquiry(email="A@x.test", created_at=at(9))),
                ("inquiries INSERT", make_inquiry(email="a@x.test", status="CLOSED")),
                ("inquiries INSERT", make_inquiry(email="b@x.test")),
                ("inquiries INSERT", make_inquiry(email="no address")),
                (
                    "appointments INSERT",
                    make_appointment(attendee_email="a@X.test", created_at=at(9)),
                ),
                (
                    "appointments INSERT",
                    make_appointment(attendee_email="b@x.test", created_at=at(9)),
                ),
            ),
        },
        [(oid(1), oid(1), 3, 2, 2, 2, 1), (oid(2), oid(1), 0, 0, 0, 0, 0)],
    ),
    "listing_facet_counts": (
        {
            "listings": [
                stored_listing(1, price=5.0, address=None),
                stored_listing(2, price=float("inf"), address=None),
                stored_listing(3, price=-1.0, address=None, status="SOLD"),
            ]
        },
        [
            *(
                (n, "FOR_SALE", "HOUSE" if n < 2 else None, None, 2, 5.0, 5.0)
                for n in range(4)
            ),
            *(
                (n, "SOLD", "HOUSE" if n < 2 else None, None, 1, None, None)
                for n in range(4)
            ),
            *(
                (n, None, "HOUSE" if n < 6 else None, None, 3, 5.0, 5.0)
                for n in range(4, 8)
            ),
        ],
    ),
    "listing_history": (
        {
            "listings": [stored_listing(1, price=None)],
            "app_requests": make_numbered_requests(
                ("listings UPDATE", {"_id": oid(1), "status": "SOLD"}, 4),
                ("listings UPDATE", {"_id": oid(1), "price": 9}, 1),
                ("listings UPDATE", {"_id": oid(1), "price": 5}, 2),
                ("listings UPDATE", {"_id": oid(1), "price": 9}, 2),
                (
                    "listings UPDATE",
                    {"_id": oid(1), "title": "T", "status": "FOR_SALE"},
                    3,
                ),
                *(
                    ("inquiries INSERT", make_inquiry(created_at=at(hour)))
                    for hour in (13, 15, 16)
                ),
            ),
        },
        [
            (oid(1), 1, "FOR_SALE", None, None, hours(1), 0),
            (oid(1), 2, "FOR_SALE", 9.0, hours(1), hours(4), 2),
            (oid(1), 3, "SOLD", 9.0, hours(4), None, 1),
        ],
    ),
    "batch_text_search": (
        {
            "listings": [
                stored_listing(1, title="Gardens", description="The garden pond"),
                stored_listing(2, title="Pond pond by town", description=None),
            ],
            "app_requests": make_numbered_requests(
                *[("listings FIND", {"search": "pond GARDEN garden"})] * 2,
                ("listings FIND", {"search": "the"}),
            ),
        },
        [
            ("pond GARDEN garden", 1, oid(1), 2.5),
            ("pond GARDEN garden", 2, oid(2), 0.75),
        ],
    ),
    "saved_search_alerts": (
        {
            "listings": [stored_listing(1)],
            "app_requests": make_numbered_requests(
                (
                    "listings FIND",
                    {"search": "parks, garden, moat", "near": [-0.1667, 5.6167]},
                ),
                ("listings INSERT", make_listing()),
                ("listings FIND", {"search": "parks, garden, moat"}),
                (
                    "listings INSERT",
                    make_listing(description="Bare", location=point(9.0, 9.0)),
                ),
                ("listings INSERT", make_listing(_id=oid(1))),
                ("listings FIND", {"search": "house"}),
            ),
        },
        [
            (2, "radius", 1, 1, None, 0.0),
            (2, "text", 1, 1, 2, None),
            (4, "text", 1, 2, 1, None),
        ],
    ),
    "dangling_document_references": (
        {
            "listings": [stored_listing(1, agent_id=oid(8))],
            "app_requests": make_numbered_requests(
                ("users INSERT", user(_id=oid(1))),
                ("users INSERT", user(_id=oid(8), role="KING")),
                ("listings INSERT", make_listing(_id=oid(2), agent_id=oid(8))),
                ("inquiries INSERT", make_inquiry(property_id=oid(2))),
                ("appointments INSERT", make_appointment(property_id=oid(3))),
            ),
        },
        [("listings.agent_id", oid(8), 2), ("appointments.property_id", oid(3), 1)],
    ),
    "audit_enum_values": (
        {
            "menu_items": [
                (2, "A", "Máin"),
                (1, "A", "Máin"),
                (3, "A", "MAIN "),
                (4, "A", None),
            ]
        },
        [("menu_items", "Máin", "MAIN", 2, 1), ("menu_items", "MAIN ", None, 1, 3)],
    ),
    "audit_foreign_keys": (
        {
            "students": [(1,)],
            "enrollments": [(1, 1, 7), (1, 1, 7), (2, None, None)],
            "app_requests": [
                make_request(1, "instructors INSERT", {"department_id": 4}, row_id=3)
            ],
        },
        [("enrollments", 1, "section_id", 7), ("instructors", 3, "department_id", 4)],
    ),
    "audit_listing_rules": (
        {
            "listings": [
                stored_listing(1),
                stored_listing(
                    2, title=None, type="house", bedrooms=-1, location=point(181.0, 0.0)
                ),
            ]
        },
        [
            (oid(2), "title", "required"),
            (oid(2), "type", "enum"),
            (oid(2), "bedrooms", "minimum"),
            (oid(2), "location.coordinates", "range"),
        ],
    ),
    "audit_not_null": (
        {
            "diners": [(1, "", None, None, None)],
            "enrollments": [(5, 0, None, AUGUST)] * 2,
        },
        [
            ("diners", 1, "phone"),
            ("diners", 1, "created_at"),
            ("enrollments", 5, "section_id"),
        ],
    ),
    "audit_primary_keys": (
        {"enrollments": [(1,), (2,), (1,), (1,)], "reservations": [(2,)]},
        [("enrollments", 1, 3)],
    ),
    "audit_text_lengths": (
        {"diners": [(1, "🍲" * 200, " " * 21)]},
        [("diners", 1, "phone", 21, 20)],
    ),
    "audit_unique_keys": (
        {"students": [(1, "S"), (2, "S"), (3, "s")], "enrollments": [(1, 1, 1)] * 2},
        [("students", "student_no", 1, 2, 1), ("students", "student_no", 2, 2, 1)],
    ),
    "audit_value_ranges": (
        {
            "courses": [(1, 1, "A", "A", 6), (2, 1, "A", "A", 7)],
            "menu_items": [(-1, "A", "MAIN", 2**32 - 1), (1, "A", "MAIN", 2**32)],
            "terms": [(1, "T", AUGUST, AUGUST)],
        },
        [
            ("courses", 2, "credit_hours", "range", "7"),
            ("menu_items", -1, "id", "unsigned", "-1"),
            ("menu_items", 1, "price_cents", "unsigned", "4294967296"),
            ("terms", 1, "end_date", "date_order", "2025-08-01"),
        ],
    ),
    "diner_identity_clusters": (
        {
            "diners": [
                (1, "A", "+1 23", None),
                (2, "B", "123", " A@x.test"),
                (3, "C", "000", "a@X.test"),
                (4, "D", "0-00", "none"),
                (5, "D", None, "none"),
            ]
        },
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    ),
    "insert_diners": (
        {"diners": [(7,)]}
        | make_request_table(
            "diners INSERT",
            {"name": "", "phone": "1"},
            {"name": "B", "phone": "1", "created_at": None},
            {"name": "C", "phone": "1", "email": "c", "created_at": at(13)},
        ),
        [
            (1, True, 8, "", "1", None, NOON),
            (2, False, *[None] * 5),
            (3, True, 9, "C", "1", "c", hours(1)),
        ],
    ),
    "insert_students": (
        make_request_table(
            "students INSERT",
            {"student_no": "1", "full_name": "A", "email": "x"},
            {"student_no": "2", "full_name": "B", "email": "x"},
            {"student_no": "2", "full_name": "C", "enrolled_at": "2025-09-01"},
            {"student_no": 3, "full_name": "D"},
        ),
        [
            (1, "accepted", 1, "1", "x", AUGUST),
            (2, "duplicate", *[None] * 4),
            (3, "accepted", 2, "2", None, SEPTEMBER),
            (4, "invalid", *[None] * 4),
        ],
    ),
    "customer_reservations": (
        {
            "app_requests": make_find_requests("diners", 5, 5, None),
            "reservations": [
                *[(2, 5, JULY_1)] * 2,
                (1, 5, JULY_1, 4),
                (3, 5, SEPTEMBER_1),
                (4, 5),
            ],
        },
        [(1, 5, JULY_1, 4, None, 1), (2, 5, JULY_1, None, None, 2)],
    ),
    "customer_orders": (
        {**ORDER_TABLES, "app_requests": make_find_requests("diners", 1, 2)},
        [(1, 1, NOON, "paid", 1, 1)],
    ),
    "dishes_ordered_together": (
        {
            "order_items": [(n, n // 2, n % 2) for n in range(7)]
            + [(7, 0, 1), (8, 9, 5), (9, 8)]
        },
        [(0, 1, 3, 3 * 5 / (4 * 3))],
    ),
    "student_enrollments": (
        {
            "enrollments": ENROLLMENT_ROWS,
            "app_requests": make_find_requests("students", 5),
        },
        [
            (1, 5, 8, None, None, 3),
            (2, 5, 8, SEPTEMBER, "A", 2),
            (3, 5, 9, AUGUST, None, 1),
        ],
    ),
    "section_enrollments": (
        {
            "enrollments": ENROLLMENT_ROWS,
            "app_requests": make_find_requests("sections", 8),
        },
        [
            (1, 8, 5, None, None, 3),
            (2, 8, 5, SEPTEMBER, "A", 2),
            (4, 8, 6, AUGUST, None, 1),
        ],
    ),
    "ingest_users": (
        make_request_table(
            "users INSERT", user(phone=None), user(full_name=" "), user(), "[]"
        ),
        [
            (1, "invalid", *[None] * 4),
            (2, "accepted", " ", "ida@example.test", "AGENT", NOON),
            (3, "duplicate", *[None] * 4),
            (4, "malformed", *[None] * 4),
        ],
    ),
    "ingest_inquiries": (
        make_request_table(
            "inquiries INSERT",
            make_inquiry(_id=5),
            make_inquiry(status="new"),
            '{"a": 1, "a": 1}',
        ),
        [
            (1, "accepted", oid(1), "obi@example.test", "NEW", NOON),
            (2, "invalid", *[None] * 4),
            (3, "malformed", *[None] * 4),
        ],
    ),
    "ingest_appointments": (
        make_request_table(
            "appointments INSERT",
            make_appointment(attendee_email="?"),
            make_appointment(agent_id="1"),
        ),
        [(1, "accepted", oid(1), oid(1), NOON, "?"), (2, "invalid", *[None] * 4)],
    ),
    "agent_double_bookings": (
        make_request_table(
            "appointments INSERT",
            *(
                make_appointment(scheduled_at=time)
                for time in (at(12), at(13), "2025-08-01T12:30:00Z")
            ),
            make_appointment(agent_id=oid(2)),
        ),
        [(1, oid(1), NOON, 1), (2, oid(1), hours(1), 1), (3, oid(1), hours(0.5), 2)],
    ),
    "latest_inquiries": (
        make_request_table(
            "inquiries INSERT",
            *(make_inquiry(created_at=at(hour)) for hour in (12, 11, 13, 12)),
        ),
        [
            (oid(1), position, request_id, time, "Obi Fern", "obi@example.test", "NEW")
            for position, request_id, time in [
                (1, 3, hours(1)),
                (2, 1, NOON),
                (3, 4, NOON),
            ]
        ],
    ),
    "property_schedule": (
        make_request_table(
            "appointments INSERT",
            *(
                make_appointment(scheduled_at=time)
                for time in (at(0), "2025-10-01T00:00:00Z", at(12))
            ),
        ),
        [
            (oid(1), 1, 3, NOON, oid(1), "Obi Fern"),
            (oid(1), 2, 1, hours(-12), oid(1), "Obi Fern"),
        ],
    ),
    "search_nearby_on_offer": (
        {
            "listings": [
                stored_listing(1, title="T", location=point(-0.186964, 5.613717)),
                stored_listing(2, status="SOLD"),
                stored_listing(3, description="Gardening"),
                stored_listing(4, location=point(-0.186964, 5.653717)),
            ]
        },
        [(oid(1), "T", 250000.0, 2, arc_length_metres(0.01))],
    ),
    "geo_cells": (
        {
            "listings": [
                stored_listing(n, location=point(*coords))
                for n, coords in enumerate(
                    [(180.0, -0.01), (0.0625, 0.06), (0.0, 91.0)]
                )
            ]
        },
        [(oid(0), 180.0, -0.01, 2880, -1), (oid(1), 0.0625, 0.06, 1, 0)],
    ),
    "nearest_sold_listings": (
        {
            "listings": [
                stored_listing(1, location=point(179.99, 0.0)),
                stored_listing(
                    2, location=point(-179.99, 0.0), status="SOLD", price=None
                ),
                stored_listing(3, location=point(179.99, 0.0), status="SOLD"),
                stored_listing(
                    4, location=point(179.99, 0.0), status="SOLD", type="LAND"
                ),
            ]
        },
        [
            (oid(1), 1, oid(3), 250000.0, 0.0),
            (oid(1), 2, oid(2), None, arc_length_metres(0.02)),
        ],
    ),
    "listing_neighbourhoods": (
        {
            "listings": [
                stored_listing(n, location=point(0.0008 * n, 0.0)) for n in (1, 2, 3, 5)
            ]
        },
        [*((oid(n), oid(1), 3) for n in (1, 2, 3)), (oid(5), oid(5), 1)],
    ),
    "text_postings": (
        {
            "listings": [
                stored_listing(
                    1, title="Cafés, the cafe; balconies", description="Of a"
                )
            ]
        },
        [("cafe", oid(1), "title", 2, 3), ("balcony", oid(1), "title", 1, 3)],
    ),
    "property_document_violations": (
        make_request_table(
            "listings INSERT",
            make_listing(
                title=ABSENT, description=None, price=-1, location=point(1, 91.0)
            ),
            make_listing(bedrooms=None),
            "{",
        ),
        [
            *(
                (1, *violation)
                for violation in [("title", "required"), ("description", "type")]
            ),
            *((1, "location.coordinates", rule) for rule in ("items", "range")),
            (1, "price", "minimum"),
            (3, "$", "malformed"),
        ],
    ),
    "document_field_census": (
        make_request_table(
            "users INSERT", '{"a": 2, "A": null}', '{"a": 2.0}', '{"\\u0061": 3}', "["
        ),
        [
            ("users", "a", "integer", 2),
            ("users", "a", "double", 1),
            ("users", "A", "null", 1),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_same_rows(
        collect_tuples(get_all_jobs()[name](spark, make_input(tmp_path, tables))),
        expected,
    )
