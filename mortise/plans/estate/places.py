"""Geospatial search and clustering of listings.

Listings without valid coordinates are excluded. Distances are great-circle metres, and all jobs
handle the antimeridian and the poles.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from mortise.operators import proximity
from mortise.operators.documents import parse_valid_documents
from mortise.operators.ordering import sort_survivors
from mortise.operators.spatial import (
    search_cells,
    with_coordinates,
    filter_within_radius,
)
from mortise.operators.text_search import match_text
from mortise.plans.estate.indexes import CELL_DEGREES, location_index
from mortise.plans.estate.search import DEFAULT_SEARCH
from mortise.schemas.estate import LISTINGS, RADIUS_SEARCH, SEARCHED_FIELDS
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

# Default search centre and radius.
DEFAULT_LONGITUDE = -0.186964
DEFAULT_LATITUDE = 5.603717
DEFAULT_RADIUS_M = 5000.0

AVAILABLE_STATUSES = ("FOR_SALE", "FOR_RENT")


def write_nearby(store: Store, matches: DataFrame) -> DataFrame:
    """Export radius search results, sorted by distance, and return the exported documents."""
    address = struct("address.city").alias("address")
    documents = matches.select("_id", "title", "price", address, "distance_m")
    return store.write_json(
        "reports/nearby_properties", sort_survivors(documents, "distance_m", "_id")
    )


def _sort_by_distance(matches: DataFrame) -> DataFrame:
    flattened_df = matches.select("_id", "title", "price", "address.city", "distance_m")
    return flattened_df.orderBy("distance_m", "_id")


def nearby_properties(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    longitude: float = DEFAULT_LONGITUDE,
    latitude: float = DEFAULT_LATITUDE,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Find listings of any status within a radius of a point, sorted by distance.

    Writes them as JSON, with the city nested under ``address``, to ``reports/nearby_properties``.
    Columns: ``_id, title, price, city, distance_m``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    matches = filter_within_radius(
        with_coordinates(source.rows(LISTINGS)), longitude, latitude, radius_m
    )
    return _sort_by_distance(write_nearby(store, matches))


def search_nearby_on_offer(
    spark: SparkSession,
    input_dir: str,
    *,
    search: str = DEFAULT_SEARCH,
    longitude: float = DEFAULT_LONGITUDE,
    latitude: float = DEFAULT_LATITUDE,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Find listings for sale or rent within a radius that match any search term.

    The cheaper status and radius filters run before text analysis. Results are sorted by matched
    terms descending, then by distance. Columns: ``_id, title, price, matched_terms, distance_m``.
    """
    available_df = (
        Source(spark, input_dir)
        .rows(LISTINGS)
        .filter(col("status").isin(*AVAILABLE_STATUSES))
    )
    nearby_df = filter_within_radius(
        with_coordinates(available_df), longitude, latitude, radius_m
    )
    return (
        match_text(nearby_df, SEARCHED_FIELDS, search)
        .select("_id", "title", "price", "matched_terms", "distance_m")
        .transform(sort_survivors, desc("matched_terms"), "distance_m", "_id")
    )


def geo_cells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Build the location index: write the listings by grid cell to ``indexes/location``.

    :func:`search_location_index` answers a radius search from it. Columns: ``_id, longitude,
    latitude, cell_x, cell_y``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    origin = source.fingerprint([LISTINGS])
    index = location_index(store, cell_degrees).build(source.rows(LISTINGS), origin)
    return index.select("_id", "longitude", "latitude", "cell_x", "cell_y")


def search_location_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    longitude: float = DEFAULT_LONGITUDE,
    latitude: float = DEFAULT_LATITUDE,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Run a radius search against the output directory's location index, refreshing it if stale.

    If the listing files are unchanged, only grid cells that intersect the search circle are read.
    Otherwise, changed listings are reindexed first. Results are sorted by distance. Columns:
    ``_id, title, price, city, distance_m``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    origin = source.fingerprint([LISTINGS])
    index = location_index(store).follow(source.rows(LISTINGS), origin)
    return _sort_by_distance(search_cells(index, longitude, latitude, radius_m))


def read_saved_radius_searches(source: Source) -> DataFrame:
    """Return the valid radius searches as ``(request_id, longitude, latitude, radius_m)``."""
    searches = parse_valid_documents(
        source.requests(LISTINGS.name, "FIND", "payload"), RADIUS_SEARCH
    )
    return searches.selectExpr(
        "request_id",
        "near[0] AS longitude",
        "near[1] AS latitude",
        f"coalesce(max_m, {DEFAULT_RADIUS_M}D) AS radius_m",
    )


def radius_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all saved radius searches, each with its own centre and radius, as one spatial join.

    Searches without ``max_m`` use the default radius, and invalid searches are skipped. Returns
    one row per search and matching listing. Columns: ``request_id, _id, distance_m``.
    """
    source = Source(spark, input_dir)
    points = with_coordinates(source.rows(LISTINGS, "location")).drop("location")
    pairs = proximity.radius_join(read_saved_radius_searches(source), points)
    return pairs.select("request_id", "target._id", "distance_m")


def nearest_sold_listings(
    spark: SparkSession,
    input_dir: str,
    *,
    k: int = 5,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Find comparable sales: the ``k`` nearest sold listings of the same type per listing for sale.

    Columns: ``_id, position, sold_id, sold_price, distance_m``. Listings with no match within
    the radius are omitted.
    """
    listings = Source(spark, input_dir).rows(
        LISTINGS, "type", "status", "price", "location"
    )
    points = with_coordinates(listings.filter("type IS NOT NULL")).drop("location")
    for_sale_df = points.filter("status = 'FOR_SALE'").drop("status", "price")
    sold_df = points.filter("status = 'SOLD'").drop("status")
    return proximity.nearest_join(
        for_sale_df, sold_df, k, radius_m, by=["type"], key="_id"
    ).selectExpr(
        "_id",
        "position",
        "target._id AS sold_id",
        "target.price AS sold_price",
        "distance_m",
    )


def listing_neighbourhoods(
    spark: SparkSession, input_dir: str, *, distance_m: float = 100.0
) -> DataFrame:
    """Cluster listings into neighbourhoods by transitively linking those within ``distance_m``.

    Columns: ``_id, neighbourhood_id, n_listings``, where ``neighbourhood_id`` is the smallest
    ``_id`` in the cluster. A listing without neighbours forms a singleton cluster.
    """
    points = with_coordinates(Source(spark, input_dir).rows(LISTINGS, "location"))
    clusters = proximity.cluster_points(points, "_id", distance_m)
    return clusters.toDF("_id", "neighbourhood_id", "n_listings")
