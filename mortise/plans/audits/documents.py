"""Audits of the estate agency's raw and stored documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from mortise.operators.documents import (
    check_typed_documents,
    field_types,
    list_violations,
    parse_documents,
)
from mortise.operators.joins import union_all
from mortise.plans.estate.arrivals import read_documents
from mortise.schemas.estate import (
    COLLECTION_NAMES,
    COLLECTIONS,
    LISTING_DOCUMENTS,
    LISTINGS,
)
from mortise.sources.source import Source

# Unenforced references between documents: (collection, field) -> referenced collection.
DOCUMENT_REFERENCES = {
    ("listings", "agent_id"): "users",
    ("inquiries", "property_id"): "listings",
    ("appointments", "property_id"): "listings",
    ("appointments", "agent_id"): "users",
}


def property_document_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report every rule violation in each incoming listing, by field, so the sender can fix it.

    Columns: ``request_id, path`` (such as ``address.city``) and ``rule``, which is one of
    malformed, required, type, enum, minimum, items, size and range.
    """
    requests = Source(spark, input_dir).requests(LISTINGS.name, "INSERT", "payload")
    return list_violations(
        parse_documents(requests, LISTING_DOCUMENTS.fields), "request_id"
    )


def audit_listing_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate stored listings against the rules for new listings and the coordinate bounds.

    Columns: ``_id, path, rule``, where the rule is required, enum, minimum, items, size or range.
    """
    listings = Source(spark, input_dir).rows(LISTINGS)
    return list_violations(
        check_typed_documents(listings, LISTING_DOCUMENTS.fields), "_id"
    )


def document_field_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the top-level fields and JSON types observed in incoming documents.

    The schemas allow additional fields, so this report is where schema drift and unknown fields
    appear. Invalid documents are included; malformed ones are not. Columns: ``collection, field,
    json_type, n_documents``.
    """
    requests = Source(spark, input_dir).requests(
        COLLECTION_NAMES, "INSERT", "target", "payload"
    )
    return (
        field_types(requests)
        .groupBy(col("target").alias("collection"), "field", "json_type")
        .agg(count("*").alias("n_documents"))
    )


def _extract_ids(collection_name: str, documents: DataFrame) -> DataFrame:
    """Extract ids as ``(owner, id, reference)``; ``reference`` is null for a document's own id."""
    stack_args = [
        f"'{parent}', {field}, '{child}.{field}'"
        for (child, field), parent in DOCUMENT_REFERENCES.items()
        if child == collection_name
    ]
    if collection_name in DOCUMENT_REFERENCES.values():
        stack_args.append(f"'{collection_name}', _id, CAST(NULL AS string)")
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (owner, id, reference)"
    )
    return documents.selectExpr(stack_expr).filter("id IS NOT NULL")


def dangling_document_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the agent and listing ids that valid documents reference but that do not exist.

    Both stored and incoming listings are included. Columns: ``reference`` (such as
    ``inquiries.property_id``), ``missing_id, n_documents``.
    """
    source = Source(spark, input_dir)
    documents = [
        (collection.name, read_documents(source, collection))
        for collection in COLLECTIONS
    ]
    documents.append((LISTINGS.name, source.rows(LISTINGS)))

    # A single aggregation over all occurrences of an id replaces four joins.
    reference_names = [f"{child}.{field}" for child, field in DOCUMENT_REFERENCES]
    count_entries = ", ".join(
        f"'{name}', count_if(reference = '{name}')" for name in reference_names
    )
    return (
        union_all(_extract_ids(name, df) for name, df in documents)
        .groupBy("owner", "id")
        .agg(
            expr("bool_or(reference IS NULL) AS found"),
            expr(f"map({count_entries}) AS counts"),
        )
        .filter("NOT found")
        .selectExpr("id", "explode(counts) AS (reference, n_documents)")
        .filter("n_documents > 0")
        .selectExpr("reference", "id AS missing_id", "n_documents")
    )
