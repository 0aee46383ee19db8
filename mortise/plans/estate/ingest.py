"""Validate and store incoming documents.

Each ingest job returns one row per request. Its ``outcome`` is ``malformed`` if the payload is not
a JSON object, ``invalid`` if a field fails validation, ``duplicate`` if it violates a unique
constraint, and otherwise ``accepted``. The other columns are null for rejected requests.
Referential integrity is not checked. Each job writes its collection and a quarantine table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get

from mortise.operators.admission import null_unless_accepted
from mortise.operators.documents import is_malformed, parse_documents
from mortise.operators.keys import assign_object_ids
from mortise.plans.estate.arrivals import ingest_collection
from mortise.schemas.estate import (
    APPOINTMENT_DOCUMENTS,
    COLLECTION_NAMES,
    INQUIRY_DOCUMENTS,
    LISTING_DOCUMENTS,
    LISTINGS,
    USER_DOCUMENTS,
)
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders


def _build_receipts(judged: DataFrame, *columns: str) -> DataFrame:
    return judged.select("request_id", "outcome", *null_unless_accepted(*columns))


def ingest_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest users, deduplicating on email and on ``_id`` and keeping the earliest.

    Columns: ``request_id, outcome, full_name, email, role, created_at``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    outcomes = ingest_collection(source, store, USER_DOCUMENTS)
    return _build_receipts(outcomes, "full_name", "email", "role", "created_at")


def ingest_properties(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming nested listings to the existing ones, rejecting duplicate ``_id`` values.

    Columns: ``request_id, outcome, type, status, price, city, longitude, latitude, n_amenities``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    outcomes = ingest_collection(source, store, LISTING_DOCUMENTS, LISTINGS)
    flat_cols = {
        "city": col("address.city"),
        "longitude": get("location.coordinates", 0),
        "latitude": get("location.coordinates", 1),
        "n_amenities": array_size("amenities"),
    }
    return _build_receipts(
        outcomes.withColumns(flat_cols), "type", "status", "price", *flat_cols
    )


def ingest_inquiries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest inquiries. Repeated messages are not deduplicated.

    Columns: ``request_id, outcome, property_id, email, status, created_at``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    outcomes = ingest_collection(source, store, INQUIRY_DOCUMENTS)
    return _build_receipts(outcomes, "property_id", "email", "status", "created_at")


def ingest_appointments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest viewing appointments. Double bookings are allowed.

    Columns: ``request_id, outcome, property_id, agent_id, scheduled_at, attendee_email``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    outcomes = ingest_collection(source, store, APPOINTMENT_DOCUMENTS)
    return _build_receipts(
        outcomes, "property_id", "agent_id", "scheduled_at", "attendee_email"
    )


def assign_document_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a deterministic, retry-safe ``_id`` to each incoming document without a valid one.

    Generated ids never collide with each other or with supplied ids. Malformed payloads are
    skipped, and nothing else is validated. Columns: ``request_id, collection, given_id, _id``.
    """
    requests = Source(spark, input_dir).requests(
        COLLECTION_NAMES, "INSERT", "target", "payload"
    )
    documents = (
        parse_documents(requests, (USER_DOCUMENTS.field("_id"),))
        .filter(~is_malformed())
        .selectExpr(
            "request_id", "target AS collection", "doc._id AS given_id", "doc._id"
        )
    )
    return assign_object_ids(materialize(documents), "request_id")
