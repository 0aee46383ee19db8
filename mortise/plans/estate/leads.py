"""Viewing bookings and lead conversion reports, using only valid inquiries and appointments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mortise.functions.clock import add_duration, duration_to_micros
from mortise.operators.joins import lookup, union_all
from mortise.operators.keys import object_id
from mortise.operators.timeline import count_overlaps
from mortise.plans.estate.arrivals import read_documents
from mortise.schemas.estate import APPOINTMENT_DOCUMENTS, INQUIRY_DOCUMENTS, LISTINGS
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders


def book_viewings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    notice_hours: float = 72.0,
) -> DataFrame:
    """Schedule a viewing with the listing's agent ``notice_hours`` after each NEW inquiry.

    Skips inquiries about unknown listings or listings without an agent. Writes the viewings to
    ``appointments``, with ``created_at`` set to the time the inquiry was sent and ``_id`` derived
    from its request id, so reruns are idempotent. Columns: ``request_id, property_id, agent_id,
    scheduled_at, attendee_name, attendee_email, attendee_phone``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    inquiries = read_documents(source, INQUIRY_DOCUMENTS).filter("status = 'NEW'")
    agents = source.rows(LISTINGS, "agent_id").dropna().toDF("property_id", "agent_id")
    viewings = lookup(inquiries, agents, "property_id").select(
        object_id(col("request_id")).alias("_id"),
        "request_id",
        "property_id",
        "agent_id",
        add_duration("created_at", timedelta(hours=notice_hours)).alias("scheduled_at"),
        *(col(name).alias(f"attendee_{name}") for name in ("name", "email", "phone")),
        col("sent_at").alias("created_at"),
    )
    return store.write(APPOINTMENT_DOCUMENTS.name, viewings).drop("_id", "created_at")


def listing_lead_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the inquiries, viewings and converted leads for each listing.

    Leads are identified by lowercased email. A lead counts as booked if a viewing of that listing
    was created for them at or after their first inquiry about it. Columns: ``_id, agent_id,
    n_inquiries, n_new, n_inquirers, n_viewings, n_booked``.
    """
    source = Source(spark, input_dir)
    inquiries = read_documents(source, INQUIRY_DOCUMENTS).selectExpr(
        "property_id", "lower(email) AS person", "created_at AS asked_at", "status"
    )
    viewings = read_documents(source, APPOINTMENT_DOCUMENTS).selectExpr(
        "property_id", "lower(attendee_email) AS person", "created_at AS booked_at"
    )
    # Compare each lead's first inquiry with their last booking to avoid a many-to-many join.
    lead_counts = (
        union_all([inquiries, viewings])
        .groupBy("property_id", "person")
        .agg(
            expr("count(asked_at) AS n_inquiries"),
            expr("count_if(status = 'NEW') AS n_new"),
            expr("IF(count(asked_at) > 0, 1, 0) AS n_inquirers"),
            expr("count(booked_at) AS n_viewings"),
            expr("IF(max(booked_at) >= min(asked_at), 1, 0) AS n_booked"),
        )
    )
    count_cols = lead_counts.columns[2:]
    funnels = lead_counts.groupBy(col("property_id").alias("_id")).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return (
        source.rows(LISTINGS, "agent_id")
        .join(funnels, "_id", "left")
        .fillna(0, count_cols)
    )


def agent_double_bookings(
    spark: SparkSession, input_dir: str, *, viewing_minutes: float = 60.0
) -> DataFrame:
    """Find appointments for the same agent that start less than ``viewing_minutes`` apart.

    Validation does not reject overlaps. Columns: ``request_id, agent_id, scheduled_at, n_clashes``.
    """
    appointments = read_documents(Source(spark, input_dir), APPOINTMENT_DOCUMENTS)
    start_times = appointments.selectExpr(
        "request_id AS id", "agent_id", "unix_micros(scheduled_at) AS time"
    )
    duration_micros = duration_to_micros(timedelta(minutes=viewing_minutes))
    return (
        count_overlaps(materialize(start_times), "agent_id", duration_micros)
        .filter("n_overlaps > 0")
        .selectExpr(
            "id AS request_id",
            "agent_id",
            "timestamp_micros(time) AS scheduled_at",
            "n_overlaps AS n_clashes",
        )
    )
