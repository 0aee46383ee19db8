"""Look up listings, inquiries and viewings in tables partitioned or clustered for each query."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from mortise.functions.clock import timestamp_literal
from mortise.operators import admission
from mortise.operators.ordering import top_k_per_group
from mortise.plans.estate.arrivals import (
    to_storage_format,
    validate_documents,
    with_ids,
)
from mortise.plans.layouts import ensure_clustered_table, ensure_sorted_copy
from mortise.schemas.documents import Collection
from mortise.schemas.estate import (
    APPOINTMENT_DOCUMENTS,
    INQUIRY_DOCUMENTS,
    LISTING_STATUSES,
    LISTING_TYPES,
    LISTINGS,
)
from mortise.schemas.requests import APP_REQUESTS
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

SCHEDULE_START = datetime(2025, 8, 1)
SCHEDULE_END = datetime(2025, 10, 1)


def _folder(value: Column, allowed: Sequence[str]) -> Column:
    """Return the partition value, or OTHER if unknown, to bound partition count on dirty data."""
    return when(value.isin(*allowed), value).otherwise("OTHER")


def listings_by_facets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    status: str = "FOR_SALE",
    listing_type: str = "HOUSE",
    min_price: float = 100_000.0,
    max_price: float = 300_000.0,
) -> DataFrame:
    """Find listings by status, type and inclusive price range, sorted by ascending price.

    Writes ``listings`` partitioned by status and type and sorted by price, then queries it.
    Columns: ``_id, title, price, bedrooms, city``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    facets = {
        "status": (status, LISTING_STATUSES),
        "type": (listing_type, LISTING_TYPES),
    }
    partition_cols = {
        f"{name}_folder": _folder(col(name), allowed)
        for name, (_, allowed) in facets.items()
    }
    listings = source.rows(LISTINGS).withColumns(partition_cols)
    matches = ensure_clustered_table(
        source,
        store,
        LISTINGS.name,
        [LISTINGS],
        lambda: listings,
        ["price", "_id"],
        list(partition_cols),
    )
    for name, (value, allowed) in facets.items():
        partition_filter = col(f"{name}_folder") == _folder(lit(value), allowed)
        matches = matches.filter(partition_filter & (col(name) == value))
    return (
        matches.filter(col("price").between(min_price, max_price))
        .select("_id", "title", "price", "bedrooms", "address.city")
        .orderBy("price", "_id")
    )


def listings_in_city(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    city: str = "Quorvane",
) -> DataFrame:
    """Find all listings whose ``address.city`` exactly matches ``city``.

    Writes ``listings`` clustered by that nested field, then queries it. Columns: ``_id, title,
    type, status, price, street, postal_code``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    listings = ensure_sorted_copy(source, store, LISTINGS, ["address.city", "_id"])
    return listings.filter(col("address.city") == city).select(
        "_id",
        "title",
        "type",
        "status",
        "price",
        "address.street",
        "address.postal_code",
    )


def _write_newest_first(
    source: Source, store: Store, collection: Collection, key_col: str, time_col: str
) -> DataFrame:
    def load_valid_documents() -> DataFrame:
        outcomes = validate_documents(
            source.requests(collection.name, "INSERT"), collection
        )
        accepted_df = with_ids(materialize(admission.accepted(outcomes)))
        # Clustering samples its input first, so materialize to avoid parsing payloads twice.
        return materialize(to_storage_format(accepted_df, collection, "request_id"))

    sort_keys = [key_col, desc(time_col), "request_id"]
    return ensure_clustered_table(
        source, store, collection.name, [APP_REQUESTS], load_valid_documents, sort_keys
    )


def _newest(
    df: DataFrame, k: int, key_col: str, time_col: str, *extra_cols: str
) -> DataFrame:
    latest_df = top_k_per_group(df, k, [key_col], [desc(time_col), "request_id"])
    return latest_df.select(key_col, "position", "request_id", time_col, *extra_cols)


def latest_inquiries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, *, k: int = 3
) -> DataFrame:
    """Return the ``k`` latest inquiries per listing, ordered by the document's ``created_at``.

    Writes valid ``inquiries`` clustered by listing, latest first, then queries them. Columns:
    ``property_id, position, request_id, created_at, name, email, status``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    inquiries = _write_newest_first(
        source, store, INQUIRY_DOCUMENTS, "property_id", "created_at"
    )
    return _newest(inquiries, k, "property_id", "created_at", "name", "email", "status")


def _lookup_schedule(
    source: Source,
    store: Store,
    key_col: str,
    extra_col: str,
    start: datetime,
    end: datetime,
    k: int,
) -> DataFrame:
    viewings = _write_newest_first(
        source, store, APPOINTMENT_DOCUMENTS, key_col, "scheduled_at"
    )
    scheduled_at = col("scheduled_at")
    in_range_df = viewings.filter(
        (scheduled_at >= timestamp_literal(start))
        & (scheduled_at < timestamp_literal(end))
    )
    return _newest(in_range_df, k, key_col, "scheduled_at", extra_col, "attendee_name")


def agent_schedule(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: datetime = SCHEDULE_START,
    end: datetime = SCHEDULE_END,
    k: int = 5,
) -> DataFrame:
    """Return the ``k`` latest appointments per agent in ``[start, end)`` (UTC).

    Writes valid ``appointments`` clustered by agent, latest first, then queries them.
    Columns: ``agent_id, position, request_id, scheduled_at, property_id, attendee_name``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    return _lookup_schedule(source, store, "agent_id", "property_id", start, end, k)


def property_schedule(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: datetime = SCHEDULE_START,
    end: datetime = SCHEDULE_END,
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` latest viewings per listing in ``[start, end)`` (UTC).

    Writes valid ``appointments`` clustered by listing, latest first, then queries them.
    Columns: ``property_id, position, request_id, scheduled_at, agent_id, attendee_name``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    return _lookup_schedule(source, store, "property_id", "agent_id", start, end, k)
