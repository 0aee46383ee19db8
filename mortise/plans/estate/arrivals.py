"""Parse, validate and write the documents in a collection's INSERT requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_parse_json

from mortise.operators import admission
from mortise.operators.documents import (
    MALFORMED,
    parse_valid_documents,
    with_unknown_fields,
)
from mortise.operators.joins import lookup, lookup_optional
from mortise.operators.keys import assign_object_ids
from mortise.plans.writing import (
    append_rows,
    get_quarantine_name,
    get_rejected_requests,
)
from mortise.schemas.documents import Collection, Field, FieldType
from mortise.schemas.estate import UNKNOWN_FIELDS_COLUMN
from mortise.schemas.tables import Table
from mortise.sources.scratch import materialize
from mortise.sources.source import Source
from mortise.sources.store import Store

# Clients may supply a well-formed _id even if the collection's schema does not declare one.
_SUPPLIED_ID_FIELD = Field("_id", FieldType.OBJECT_ID, checked=False)


def read_documents(source: Source, collection: Collection) -> DataFrame:
    """Return the INSERT requests whose document is valid, with its fields as columns."""
    return parse_valid_documents(
        source.requests(collection.name, "INSERT"), collection.fields
    )


def validate_documents(requests: DataFrame, collection: Collection) -> DataFrame:
    """Classify each batch or streaming request as malformed, invalid or accepted."""
    fields = collection.fields
    if all(field.name != _SUPPLIED_ID_FIELD.name for field in fields):
        fields = (_SUPPLIED_ID_FIELD, *fields)
    return admission.judge_payloads(requests, fields, malformed=MALFORMED).drop("sent")


def _find_duplicate_id_requests(accepted: DataFrame) -> DataFrame:
    """Return ``_id, request_id, _first`` for requests that reuse an earlier request's ``_id``."""
    supplied_ids = accepted.select("_id", "request_id").dropna()
    id_counts = supplied_ids.groupBy("_id").agg(
        F.min("request_id").alias("_first"), count("*").alias("_claims")
    )
    # Materialize so the size is known before any shuffle. A join converted to a broadcast at
    # runtime gets no skew splitting, which can leave all rows for one _id in a single task.
    duplicate_ids = materialize(id_counts.filter("_claims > 1").drop("_claims"))
    duplicate_requests = lookup(supplied_ids, duplicate_ids, "_id", "left").filter(
        "request_id > _first"
    )
    return materialize(duplicate_requests.distinct())


def with_ids(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Assign each accepted request its supplied ``_id``, unless an earlier request used it.

    The others get an id derived from ``request_id``, so it is deterministic across reruns.
    """
    # Duplicates are usually few, which avoids shuffling the documents. If there are many, adding
    # request_id to the join key prevents skew from documents that share one _id.
    joined = lookup_optional(
        accepted, _find_duplicate_id_requests(accepted), "_id", "request_id"
    )
    deduplicated_id = expr("IF(request_id = coalesce(_first, request_id), _id, NULL)")
    return assign_object_ids(
        joined.withColumn("_id", deduplicated_id).drop("_first"), "request_id", existing
    )


def to_storage_format(
    requests: DataFrame, collection: Collection, *extra_columns: str
) -> DataFrame:
    """Convert accepted requests that have an ``_id`` to the storage schema, keeping unknown fields.

    A supplied ``_id`` that the collection does not declare is also kept as an unknown field.
    """
    field_names = (field.name for field in collection.fields if field.name != "_id")
    documents = with_unknown_fields(requests, UNKNOWN_FIELDS_COLUMN, collection.fields)
    return documents.select("_id", *field_names, UNKNOWN_FIELDS_COLUMN, *extra_columns)


def to_export_format(documents: DataFrame) -> DataFrame:
    """Parse stored documents' unknown fields so they export as a JSON object, not a string."""
    return documents.withColumn(
        UNKNOWN_FIELDS_COLUMN, try_parse_json(UNKNOWN_FIELDS_COLUMN)
    )


def prepare_document_inserts(
    requests: DataFrame, collection: Collection, existing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the new documents to append to ``existing``, and the validation results."""
    validated = materialize(validate_documents(requests, collection))
    validated = admission.refuse_duplicates(
        validated, collection.unique, "request_id", existing, optional="_id"
    )
    # If _id is a unique key, the accepted requests are already deduplicated on it.
    accepted = admission.accepted(validated)
    if ("_id",) in collection.unique:
        accepted = assign_object_ids(accepted, "request_id", existing)
    else:
        accepted = with_ids(accepted, existing)
    return to_storage_format(accepted, collection), validated


def insert_documents(
    requests: DataFrame, collection: Collection, existing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Insert the JSON documents in ``(request_id, payload)`` rows into a collection.

    Each succeeds or fails independently. Returns the updated collection and the validation results.
    """
    documents, validated = prepare_document_inserts(requests, collection, existing)
    return documents if existing is None else existing.unionByName(documents), validated


def ingest_collection(
    source: Source, store: Store, collection: Collection, stored_as: Table | None = None
) -> DataFrame:
    """Write accepted documents, quarantine rejected ones, and return the validation results.

    If ``stored_as`` gives the collection's source table, appends to it without copying it.
    """
    name = collection.name
    existing = source.rows(stored_as) if stored_as else None
    documents, validated = prepare_document_inserts(
        source.requests(name, "INSERT"), collection, existing
    )
    quarantine = {get_quarantine_name(name): get_rejected_requests(validated)}
    if stored_as:
        append_rows(source, store, {stored_as: documents}, quarantine)
    else:
        store.write_all({name: documents, **quarantine})
    return validated
