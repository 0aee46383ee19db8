"""Generate alerts for new listings that match saved searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, concat_ws, count, explode, isnull, lit

from mortise.functions.text import search_terms
from mortise.operators import admission, proximity
from mortise.operators.documents import parse_valid_documents
from mortise.operators.joins import lookup, union_all
from mortise.operators.keys import assign_object_ids
from mortise.operators.ordering import running_sum
from mortise.operators.spatial import with_coordinates
from mortise.plans.estate.arrivals import validate_documents
from mortise.plans.estate.places import read_saved_radius_searches
from mortise.schemas.estate import (
    LISTING_DOCUMENTS,
    LISTINGS,
    SEARCHED_FIELDS,
    TEXT_SEARCH,
)
from mortise.session import run_in_parallel
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders


def _read_new_listings(source: Source) -> DataFrame:
    existing_keys = source.keys(LISTINGS)
    validated = validate_documents(
        source.requests(LISTINGS.name, "INSERT"), LISTING_DOCUMENTS
    )
    validated = validated.select(
        "request_id", "_id", *SEARCHED_FIELDS, "location", "outcome", "reasons"
    )
    validated = admission.refuse_duplicates(
        materialize(validated), LISTING_DOCUMENTS.unique, "request_id", existing_keys
    )
    return materialize(
        assign_object_ids(admission.accepted(validated), "request_id", existing_keys)
    )


def _build_radius_alerts(source: Source, listings: DataFrame) -> DataFrame:
    centres = read_saved_radius_searches(source).withColumnRenamed(
        "request_id", "search_id"
    )
    points = with_coordinates(listings).select(
        "request_id", "_id", "longitude", "latitude"
    )
    return (
        proximity.radius_join(centres, points)
        .selectExpr(
            "target.request_id",
            "target._id",
            "search_id",
            "1L AS n_saved",
            "distance_m",
        )
        .filter("search_id < request_id")
    )


def _build_text_alerts(source: Source, listings: DataFrame) -> DataFrame:
    def explode_terms(df: DataFrame, *fields: str) -> DataFrame:
        terms = array_distinct(search_terms(concat_ws(" ", *fields)))
        return df.withColumn("term", explode(terms)).drop(*fields)

    search_requests = parse_valid_documents(
        source.requests(LISTINGS.name, "FIND", "payload"), TEXT_SEARCH
    )
    search_requests = materialize(search_requests.select("request_id", "search"))
    searches = materialize(
        search_requests.groupBy("search").agg(F.min("request_id").alias("search_id"))
    )
    matches = materialize(
        explode_terms(listings, *SEARCHED_FIELDS)
        .join(explode_terms(searches, "search"), "term")
        .filter("search_id < request_id")
        .groupBy("request_id", "_id", "search_id")
        .agg(count("*").cast("int").alias("matched_terms"))
    )
    # A running count per search gives the number of times it was saved before each match.
    timeline = union_all(
        [matches, lookup(search_requests, searches, "search").drop("search")]
    )
    is_save_event = isnull("matched_terms")
    with_counts = running_sum(
        timeline, "n_saved", is_save_event.cast("int"), ["search_id"], ["request_id"]
    )
    return with_counts.filter(~is_save_event)


def saved_search_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each newly accepted listing against the text and radius searches saved before it.

    Requests with the same search text are grouped under the earliest request id, and ``n_saved``
    counts those that precede the listing. Writes the alerts, each with its listing's ``_id``, to
    ``alerts``. Columns: ``request_id`` (the listing's), ``kind`` (text or radius), ``search_id,
    n_saved, matched_terms, distance_m``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    listings = _read_new_listings(source)
    alerts_by_kind = run_in_parallel(
        spark,
        {
            "text": lambda: _build_text_alerts(source, listings),
            "radius": lambda: _build_radius_alerts(source, listings),
        },
    )
    alerts = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in alerts_by_kind.items()
    )
    columns = (
        "request_id",
        "kind",
        "search_id",
        "n_saved",
        "matched_terms",
        "distance_m",
    )
    return store.write("alerts", alerts.select("_id", *columns)).drop("_id")
