"""Update, upsert and export stored listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, isnull, lit

from mortise.operators import admission
from mortise.operators.merge import get_latest_values, update_by_key, upsert
from mortise.operators.ordering import top_k_per_group
from mortise.plans.estate.arrivals import (
    to_export_format,
    to_storage_format,
    validate_documents,
)
from mortise.plans.writing import write_edits
from mortise.schemas.estate import (
    EDITABLE_FIELDS,
    LISTING_DOCUMENTS,
    LISTING_EDIT,
    LISTINGS,
)
from mortise.sources.rewrite import Rewrite
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders


def apply_listing_edits(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the latest edited values into listings, and set ``updated_at`` on the edited rows."""
    merged = update_by_key(listings, changes, "_id", EDITABLE_FIELDS)
    return merged.withColumn("updated_at", coalesce("edited_at", "updated_at"))


def validate_listing_edits(source: Source) -> DataFrame:
    """Validate the values in edit requests, without checking that the listing exists."""
    return admission.judge_payloads(
        source.requests(LISTINGS.name, "UPDATE"), LISTING_EDIT
    )


def validate_upserts(source: Source) -> DataFrame:
    """Validate the listing documents submitted as upserts, which require an ``_id``."""
    validated = validate_documents(
        source.requests(LISTINGS.name, "INSERT"), LISTING_DOCUMENTS
    )
    return admission.refuse(
        validated, admission.INVALID, {"_id: required": isnull("_id")}
    )


def get_latest_upserts(judged: DataFrame) -> DataFrame:
    """Return the latest accepted document per ``_id`` as a listing, with its ``request_id``."""
    latest = top_k_per_group(
        admission.accepted(judged), 1, ["_id"], [desc("request_id")]
    )
    return to_storage_format(latest, LISTING_DOCUMENTS, "request_id")


def update_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply edits to title, description, status and price, using last-write-wins per field.

    An edit is rejected entirely if any value would be invalid in a new listing. Writes ``listings``
    and its quarantine table. Columns, one row per listing: ``_id, title, description, status,
    price, updated_at, n_updates``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    validated = validate_listing_edits(source)
    validated = materialize(
        admission.reject_missing(validated, "_id", source.keys(LISTINGS))
    )
    changes = get_latest_values(admission.accepted(validated), "_id", EDITABLE_FIELDS)
    rewrite = Rewrite.of(source, LISTINGS, [("_id", changes.select("_id"))])
    write_edits(store, rewrite, apply_listing_edits(rewrite.rows, changes), validated)
    return apply_listing_edits(source.rows(LISTINGS), changes).selectExpr(
        "_id", *EDITABLE_FIELDS, "updated_at", "coalesce(n_edits, 0) AS n_updates"
    )


def upsert_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert full listing documents by ``_id``: replace existing listings and insert new ones.

    A document must be valid and have an ``_id``; the latest one received per ``_id`` is used.
    Writes ``listings`` and its quarantine table. Columns, one row per resulting listing: ``_id,
    outcome`` (kept, replaced or inserted), ``request_id, title, status, price, bedrooms, city``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    validated = materialize(validate_upserts(source))
    existing_keys = source.keys(LISTINGS).withColumn("existed", lit(True))
    incoming = materialize(
        get_latest_upserts(validated).join(existing_keys, "_id", "left")
    )
    rewrite = Rewrite.of(source, LISTINGS, [("_id", incoming.select("_id"))])
    write_edits(store, rewrite, upsert(rewrite.rows, incoming, ["_id"]), validated)
    listings = upsert(source.rows(LISTINGS), incoming, ["_id"])
    outcome_expr = """CASE
        WHEN request_id IS NULL THEN 'kept' WHEN existed THEN 'replaced' ELSE 'inserted'
    END AS outcome"""
    return listings.selectExpr(
        "_id",
        outcome_expr,
        "request_id",
        "title",
        "status",
        "price",
        "bedrooms",
        "address.city",
    )


def export_listings_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every listing as a line of nested JSON to ``exports/listings``, and read it back.

    Nothing is lost on the way: null stays different from empty, and times keep their microseconds.
    Columns, from the files as read back: ``_id, title, description, price, city, postal_code,
    longitude, latitude, n_amenities, n_images, created_at, updated_at``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    return store.write_json(
        "exports/listings", to_export_format(source.rows(LISTINGS))
    ).selectExpr(
        "_id",
        "title",
        "description",
        "price",
        "address.city",
        "address.postal_code",
        "get(location.coordinates, 0) AS longitude",
        "get(location.coordinates, 1) AS latitude",
        "array_size(amenities) AS n_amenities",
        "array_size(images) AS n_images",
        "created_at",
        "updated_at",
    )
