"""Identity resolution: find and merge duplicate diner records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lower,
    regexp_replace,
    trim,
    when,
)

from mortise.operators import referential
from mortise.operators.components import label_clusters
from mortise.operators.joins import lookup, union_all
from mortise.plans.writing import read_database, write_database
from mortise.schemas.restaurant import DINERS, FOOD_ORDERS, RESERVATIONS
from mortise.sources.source import Source, open_folders


def build_identity_clusters(diners: DataFrame) -> DataFrame:
    """Return ``(id, cluster_id, cluster_size)`` for diners linked by a phone or an email.

    Each diner is linked only to the lowest id with the same contact, so the edge count is linear
    rather than quadratic in the number of records sharing that contact.
    """
    digits = regexp_replace("phone", "[^0-9]+", "")
    email = lower(trim("email"))
    # Only emails contain an @, so phone and email keys cannot collide.
    match_keys = array(
        when(digits.rlike("[1-9]"), digits), when(email.contains("@"), email)
    )
    contacts = diners.select("id", explode(match_keys).alias("contact")).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("id").alias("first_id"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = (
        lookup(contacts, shared_contacts, "contact")
        .filter("id <> first_id")
        .select("id", "first_id")
    )
    return label_clusters(diners.selectExpr("id", "id AS node"), edges)


def diner_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster customer records that are transitively linked by shared phones or emails.

    Phones are compared by their digits, and emails after trimming and lowercasing. Placeholders
    are ignored: a phone needs a nonzero digit, and an email an @. Columns, for every diner: ``id,
    cluster_id, cluster_size``, where ``cluster_id`` is the cluster's lowest id.
    """
    return build_identity_clusters(Source(spark, input_dir).rows(DINERS))


def merge_duplicate_diners(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each cluster of :func:`diner_identity_clusters` into its record with the lowest id.

    Reservations and orders are reassigned to the surviving record before duplicates are deleted, so
    no row is orphaned. Writes the three tables and ``merged_diners``, the old-to-new id mapping.
    Columns, for every surviving record that had duplicates: ``id, n_merged, n_reservations_moved,
    n_orders_moved``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    db = read_database(source, DINERS, RESERVATIONS, FOOD_ORDERS)
    duplicates = build_identity_clusters(db[DINERS]).filter("id <> cluster_id")
    key_map = store.write(
        "merged_diners", duplicates.selectExpr("id AS old_id", "cluster_id AS new_id")
    )

    updated_tables = {
        child: referential.replace_keys(db[child], fk.column, key_map)
        for child, fk in referential.references_to(db, DINERS)
    }
    updated_tables[DINERS] = db[DINERS].join(
        key_map.selectExpr("old_id AS id"), "id", "left_anti"
    )
    write_database(store, updated_tables)

    count_sources = {
        "n_merged": source.keys(DINERS, "customer_id"),
        "n_reservations_moved": source.rows(RESERVATIONS, "customer_id"),
        "n_orders_moved": source.rows(FOOD_ORDERS, "customer_id"),
    }
    key_references = union_all(
        df.selectExpr("customer_id AS old_id", f"true AS {name}")
        for name, df in count_sources.items()
    )
    return (
        key_references.groupBy("old_id")
        .agg(*(count(name).alias(name) for name in count_sources))
        .join(key_map, "old_id")
        .groupBy(col("new_id").alias("id"))
        .agg(*(F.sum(name).alias(name) for name in count_sources))
    )
