"""Schemas for the application and back-office request feeds."""

from dataclasses import replace

from mortise.schemas.tables import Attribute, Table

APP_REQUESTS = Table(
    "app_requests",
    (
        Attribute("request_id", "bigint"),  # arrival order
        Attribute("statement_id", "bigint"),  # shared by all rows of a statement
        Attribute("target", "string"),  # table or collection name
        Attribute("op", "string"),  # INSERT, UPDATE, DELETE, REKEY or FIND
        Attribute("row_id", "bigint", nullable=True),
        Attribute("new_id", "bigint", nullable=True),  # replaces row_id in a REKEY
        Attribute("payload", "string", nullable=True),  # single-line JSON
        Attribute("sent_at", "timestamp"),  # client-side timestamp
    ),
    feed=True,
)

# Restaurant and campus back-office requests are numbered independently of application requests.
OFFICE_REQUESTS = replace(APP_REQUESTS, name="office_requests")
