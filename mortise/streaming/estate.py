"""Streaming validation and matching of the estate agency's documents."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from mortise.operators import admission
from mortise.operators.documents import parse_valid_documents
from mortise.operators.joins import lookup_optional, union_all
from mortise.plans.estate.arrivals import (
    to_storage_format,
    validate_documents,
    with_ids,
)
from mortise.plans.writing import get_quarantine_name, get_rejected_requests
from mortise.schemas.documents import Collection
from mortise.schemas.estate import (
    APPOINTMENT_DOCUMENTS,
    INQUIRY_DOCUMENTS,
    USER_DOCUMENTS,
)
from mortise.schemas.requests import APP_REQUESTS
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders, select_requests
from mortise.sources.store import Store
from mortise.streaming.runner import FILES_PER_BATCH, process_available_batches
from mortise.streaming.tables import BatchTable


def _read_insert_stream(
    source: Source, collection: Collection, files_per_batch: int
) -> DataFrame:
    return select_requests(
        source.stream(APP_REQUESTS, files_per_batch), collection.name, "INSERT"
    )


def _get_first_occurrences(judged: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Emit each distinct accepted value of ``fields`` in the batch where it first appears."""
    values_df = admission.accepted(judged).unpivot([], list(fields), "_field", "_debut")
    return values_df.dropna().dropDuplicates()


def ingest_stream(
    source: Source,
    store: Store,
    collection: Collection,
    files_per_batch: int,
    *unique: str,
) -> tuple[DataFrame, DataFrame]:
    """Route each incoming document exactly once to its collection or its quarantine table.

    A document is also rejected if one of its ``unique`` fields duplicates a value from an earlier
    batch, or from a lower request id in the same batch. Spark's state store tracks the values seen,
    so batches never scan the stored documents. Returns both updated tables.
    """
    requests_df = _read_insert_stream(source, collection, files_per_batch)
    validated_df = validate_documents(
        requests_df.dropDuplicates(["request_id"]), collection
    )
    first_seen_df = _get_first_occurrences(
        validate_documents(requests_df, collection), ["_id", *unique]
    )
    target_table = BatchTable(store, collection.name)
    quarantine_table = BatchTable(store, get_quarantine_name(collection.name))

    def build_outputs(
        accepted_df: DataFrame, df: DataFrame
    ) -> dict[BatchTable, DataFrame]:
        return {
            target_table: to_storage_format(accepted_df, collection, "request_id"),
            quarantine_table: get_rejected_requests(df, *unique),
        }

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.filter("request_id IS NOT NULL")
        for field in ("_id", *unique):
            values_df = batch_df.filter(col("_field") == field)
            values_df = values_df.selectExpr(
                f"_debut AS {field}", f"true AS _new_{field}"
            )
            df = lookup_optional(df, values_df, field)
        df = df.withColumn("_id", when(col("_new__id"), col("_id")))
        duplicate_checks = {
            f"{n}: not unique": isnotnull(n) & isnull(f"_new_{n}") for n in unique
        }
        df = materialize(admission.refuse(df, admission.DUPLICATE, duplicate_checks))
        df = admission.refuse_duplicates(
            df, [(field,) for field in unique], "request_id"
        )
        outputs = build_outputs(with_ids(admission.accepted(df)), df)
        store.side_by_side(
            {
                t: partial(t.write, output_df, batch_id)
                for t, output_df in outputs.items()
            }
        )

    store.side_by_side(
        {
            t: partial(t.create, output_df)
            for t, output_df in build_outputs(validated_df, validated_df).items()
        }
    )
    process_available_batches(
        union_all([validated_df, first_seen_df]), store, collection.name, route_batch
    )
    return target_table.read(), quarantine_table.read()


def stream_validated_inquiries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate incoming inquiries, storing valid ones as typed rows and quarantining the rest raw.

    Columns, read back from both outputs: ``request_id, route`` (accepted or rejected), ``failed,
    property_id, created_at``. ``failed`` lists the invalid fields, or is ``$`` if the payload is
    not a JSON object.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    stored_df, quarantine_df = ingest_stream(
        source, store, INQUIRY_DOCUMENTS, files_per_batch
    )
    fields_expr = (
        "array_distinct(transform(reasons, reason -> substring_index(reason, ':', 1)))"
    )
    rejected_df = quarantine_df.selectExpr(
        "request_id",
        "'rejected' AS route",
        f"array_join(sort_array({fields_expr}), ',') AS failed",
    )
    accepted_df = stored_df.selectExpr(
        "request_id", "'accepted' AS route", "property_id", "created_at"
    )
    return union_all([rejected_df, accepted_df])


def stream_unique_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest users, enforcing email uniqueness across batches and restarts.

    The first valid user with a given email is kept permanently; later duplicates and invalid users
    are quarantined. Columns, for every stored user: ``email, request_id, n_refused``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    stored_df, quarantine_df = ingest_stream(
        source, store, USER_DOCUMENTS, files_per_batch, "email"
    )
    duplicate_counts_df = (
        quarantine_df.filter(col("outcome") == admission.DUPLICATE)
        .groupBy("email")
        .count()
    )
    return stored_df.join(duplicate_counts_df, "email", "left").selectExpr(
        "email", "request_id", "coalesce(count, 0) AS n_refused"
    )


def _read_lead_stream(
    source: Source, collection: Collection, email_column: str, files_per_batch: int
) -> DataFrame:
    """Stream the person, listing and creation time of valid documents that have an email."""
    documents_df = parse_valid_documents(
        _read_insert_stream(source, collection, files_per_batch), collection.fields
    )
    lead_exprs = f"lower({email_column}) AS person", "unix_millis(created_at) AS at"
    return documents_df.selectExpr(
        "request_id", "target", "property_id", *lead_exprs
    ).dropna()


def _matches(left_df: DataFrame, right_df: DataFrame, max_wait_ms: int) -> DataFrame:
    """Join inquiries in ``left_df`` to bookings in ``right_df`` made up to ``max_wait_ms`` later.

    This range join uses time buckets of width ``max_wait_ms``. Each booking joins only to its own
    bucket and the previous one, which avoids comparing a person's entire history for a listing.
    """
    bucket_expr = f"at DIV {max(max_wait_ms, 1)}"
    inquiries_df = left_df.filter(col("target") == INQUIRY_DOCUMENTS.name).selectExpr(
        "*",
        "request_id AS inquiry_request_id",
        "at AS asked_at",
        f"{bucket_expr} AS period",
    )
    bookings_df = right_df.filter(
        col("target") == APPOINTMENT_DOCUMENTS.name
    ).selectExpr(
        "*",
        "request_id AS appointment_request_id",
        "at AS booked_at",
        f"explode(array({bucket_expr} - 1, {bucket_expr})) AS period",
    )
    return (
        inquiries_df.join(bookings_df, ["property_id", "person", "period"])
        .withColumn("wait_ms", col("booked_at") - col("asked_at"))
        .filter(col("wait_ms").between(0, max_wait_ms))
        .select(
            "inquiry_request_id", "appointment_request_id", "property_id", "wait_ms"
        )
    )


def stream_inquiry_viewings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    within_hours: float = 72.0,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match inquiries to viewings booked within ``within_hours``, regardless of arrival order.

    The join keys are the listing and the case-insensitive email. Each match is appended once to
    ``inquiry_viewings``. A stream-stream join cannot split a hot key, so incoming rows are persisted
    in ``leads`` instead, and each batch reads only the time ranges it needs. Columns:
    ``inquiry_request_id, appointment_request_id, property_id, wait_ms``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    max_wait_ms = timedelta(hours=within_hours) // timedelta(milliseconds=1)
    leads_df = _read_lead_stream(
        source, INQUIRY_DOCUMENTS, "email", files_per_batch
    ).unionByName(
        _read_lead_stream(
            source, APPOINTMENT_DOCUMENTS, "attendee_email", files_per_batch
        )
    )
    leads_table = BatchTable(store, "leads", along="at").create(leads_df)
    matches_table = BatchTable(store, "inquiry_viewings").create(
        _matches(leads_df, leads_df, max_wait_ms)
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = leads_table.write(batch_df, batch_id)
        previous_df = leads_table.read_near(new_df, batch_id, margin=max_wait_ms)
        new_inquiry_matches_df = _matches(
            new_df, previous_df.unionByName(new_df), max_wait_ms
        )
        matches_table.write(
            new_inquiry_matches_df.unionByName(
                _matches(previous_df, new_df, max_wait_ms)
            ),
            batch_id,
        )

    process_available_batches(
        leads_df.dropDuplicates(["request_id"]), store, matches_table.name, match_batch
    )
    return matches_table.read()
