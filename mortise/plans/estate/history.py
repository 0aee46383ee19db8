"""Build the version history of listings (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from mortise.operators import admission
from mortise.operators.joins import lookup, union_all
from mortise.operators.ordering import running_max, running_sum
from mortise.plans.estate.arrivals import read_documents
from mortise.plans.estate.changes import validate_listing_edits
from mortise.schemas.estate import INQUIRY_DOCUMENTS, LISTINGS
from mortise.sources.scratch import materialize, materialize_all
from mortise.sources.source import open_folders

_TRACKED_COLUMNS = ("status", "price")

# Phases break ties between events with the same timestamp.
_BEFORE, _DURING, _AFTER = range(3)
_EVENT_ORDER = ["at", "phase", "request_id"]


def _changes(listings: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the timestamps at which edits make a net change to a listing, with the new values.

    State is captured just before and just after each timestamp's edits, in a single timeline.
    """
    phases = explode(lit([_BEFORE, _AFTER]))
    snapshot_points = edits.select("_id", "at").distinct().withColumn("phase", phases)
    timeline = union_all([snapshot_points, edits.withColumn("phase", lit(_DURING))])
    for name in _TRACKED_COLUMNS:
        field_edit = when(
            isnotnull(name), struct("at", "request_id", col(name).alias("value"))
        )
        timeline = running_max(
            timeline, f"last_{name}", field_edit, ["_id"], _EVENT_ORDER
        )
    state = struct(
        *(coalesce(f"last_{name}.value", name).alias(name) for name in _TRACKED_COLUMNS)
    )
    return (
        lookup(
            timeline.filter(col("phase") != _DURING).drop(*_TRACKED_COLUMNS),
            listings,
            "_id",
        )
        .groupBy("_id", "at")
        .agg(
            min_by(state, "phase").alias("before"),
            max_by(state, "phase").alias("after"),
        )
        .filter("NOT before <=> after")
        .select("_id", "at", "after.*")
    )


def listing_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each listing's SCD Type 2 history of status and price, with inquiry counts per version.

    Version 1 is the stored listing. A new version starts whenever the edits at one timestamp make
    a net change to status or price. An inquiry is attributed to the version in effect when it was
    created. Writes ``listing_history``. Columns: ``_id, version, status, price, valid_from,
    valid_to, n_inquiries``; ``valid_from`` is null for the first version and ``valid_to`` for the
    last.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    listings = source.rows(LISTINGS, *_TRACKED_COLUMNS)
    edits = admission.accepted(validate_listing_edits(source)).dropna(
        how="all", subset=_TRACKED_COLUMNS
    )
    inquiries = read_documents(source, INQUIRY_DOCUMENTS).selectExpr(
        "property_id AS _id", "created_at AS at", "request_id", f"{_AFTER} AS phase"
    )
    edits, inquiries = materialize_all(
        edits.selectExpr("_id", "sent_at AS at", "request_id", *_TRACKED_COLUMNS),
        lookup(inquiries, listings, "_id", "left_semi"),
    )
    # Each change closes the current version, then opens the next. Stored values open version 1.
    phases = explode(lit([_BEFORE, _DURING]))
    changes = materialize(_changes(listings, edits)).withColumn("phase", phases)
    timeline = union_all(
        [changes, listings.withColumn("phase", lit(_DURING)), inquiries]
    )
    is_version_end, is_version_start, is_inquiry = (
        col("phase") == phase for phase in (_BEFORE, _DURING, _AFTER)
    )
    versions = (
        running_sum(
            timeline, "version", is_version_start.cast("int"), ["_id"], _EVENT_ORDER
        )
        .groupBy("_id", col("version").cast("int").alias("version"))
        .agg(
            *(
                F.max(when(is_version_start, col(name))).alias(name)
                for name in _TRACKED_COLUMNS
            ),
            F.max(when(is_version_start, col("at"))).alias("valid_from"),
            F.max(when(is_version_end, col("at"))).alias("valid_to"),
            count_if(is_inquiry).alias("n_inquiries"),
        )
    )
    return store.write("listing_history", versions)
