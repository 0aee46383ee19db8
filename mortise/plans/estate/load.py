"""Build the estate agency's database from raw JSON documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mortise.operators.joins import union_all
from mortise.operators.spatial import search_cells
from mortise.operators.text_search import search_index
from mortise.plans.estate import places
from mortise.plans.estate.arrivals import ingest_collection
from mortise.plans.estate.indexes import CELL_DEGREES, location_index, text_index
from mortise.plans.estate.search import DEFAULT_SEARCH, write_matches
from mortise.schemas.estate import COLLECTIONS, LISTINGS
from mortise.schemas.requests import APP_REQUESTS
from mortise.sources.catalog import create_tables, publish_tables
from mortise.sources.source import open_folders


def estate_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    search: str = DEFAULT_SEARCH,
    longitude: float = places.DEFAULT_LONGITUDE,
    latitude: float = places.DEFAULT_LATITUDE,
    radius_m: float = places.DEFAULT_RADIUS_M,
) -> DataFrame:
    """Load the estate database from INSERT requests only, then index and search it.

    Writes the four collections and registers them in the catalog. Also writes their quarantine
    tables and the listings' text and location indexes. Runs one radius search and one text search
    against the indexes and exports the results as JSON under ``reports/``. Columns: ``collection,
    outcome, n_documents, first_request_id``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    origin = f"loaded-{source.fingerprint([APP_REQUESTS])}"
    outcomes = store.side_by_side(
        {
            spec.name: partial(ingest_collection, source, store, spec)
            for spec in COLLECTIONS
        }
    )
    listings = store.read(LISTINGS.name)

    def search_by_radius() -> None:
        index = location_index(store, CELL_DEGREES).build(listings, origin)
        places.write_nearby(store, search_cells(index, longitude, latitude, radius_m))

    def search_by_text() -> None:
        scores = search_index(text_index(store).build(listings, origin), search)
        write_matches(store, listings.join(scores, "_id"))

    def register_tables() -> None:
        schemas = {name: store.read(name).schema.toDDL() for name in outcomes}
        publish_tables(store, create_tables(store, "estate", schemas), schemas)

    store.side_by_side(
        {"place": search_by_radius, "text": search_by_text, "catalog": register_tables}
    )
    return (
        union_all(
            df.select("target", "outcome", "request_id") for df in outcomes.values()
        )
        .groupBy(col("target").alias("collection"), "outcome")
        .agg(
            count("*").alias("n_documents"),
            F.min("request_id").alias("first_request_id"),
        )
    )
