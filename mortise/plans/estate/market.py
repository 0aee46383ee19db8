"""Market analytics: listing counts, price statistics and price prediction."""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    expr,
    grouping_id,
    percentile_approx,
    trim,
)

from mortise.functions.clock import timestamp_literal
from mortise.functions.text import fold_case_and_accents
from mortise.operators.joins import lookup, union_all
from mortise.schemas.estate import LISTING_TYPES, LISTINGS
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

# Spark sorts NaN above infinity, so this excludes both.
_FINITE_PRICE = "price < double('inf')"

# A quartile's rank error is at most the group size divided by this value.
_QUARTILE_ACCURACY = 1000

_HOME_FEATURES = {
    "log_area": "ln(area_sqft)",
    **{
        f"is_{type_name.lower()}": f"type <=> '{type_name}'"
        for type_name in LISTING_TYPES
    },
    **{
        f"log_{name}": f"log1p(greatest({name}, 0))"
        for name in ("bedrooms", "bathrooms", "extras")
    },
}

# Pseudo-count of listings used to shrink a location's price effect towards its parent area's.
_PRIOR_WEIGHT = 0.5
_FALLBACK_PRICE = 100_000
_LOCATION_LEVELS = ("region", "town")

# Partial sums merge in nondeterministic order, so round off the fit's floating-point noise.
_LOG_PRICE_DECIMALS = 6
_MAX_LOG_PRICE = 700


def listing_facet_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute listing counts and price ranges for every combination of status, type and city.

    ``level`` is a bitmask of the rolled-up facets (status 4, type 2, city 1), which distinguishes
    subtotal nulls from missing values. Negative and infinite prices are ignored. Columns: ``level,
    status, type, city, n_listings, min_price, max_price``.
    """
    facets = ("status", "type", "city")
    listings = (
        Source(spark, input_dir)
        .rows(LISTINGS)
        .withColumn("city", col("address.city"))
        .withColumn("price", expr(f"IF(price >= 0 AND {_FINITE_PRICE}, price, NULL)"))
    )
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    aggregated_df = listings.groupBy(*facets).agg(
        count("*").alias("n"), F.min("price").alias("low"), F.max("price").alias("high")
    )
    cube_df = aggregated_df.cube(*facets).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("n").alias("n_listings"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
    )
    return cube_df.select("level", *facets, "n_listings", "min_price", "max_price")


def approx_price_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quartiles of positive prices per city, type and status.

    Each quartile is an observed price with a rank error of at most 0.1% of the group size.
    Columns: ``city, type, status, n_listings, p25, p50, p75``.
    """
    keys = ("city", "type", "status")
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    estimates = percentile_approx("price", list(quantiles.values()), _QUARTILE_ACCURACY)
    return (
        Source(spark, input_dir)
        .rows(LISTINGS)
        .select("address.city", "type", "status", "price")
        .dropna()
        .filter(f"price > 0 AND {_FINITE_PRICE}")
        .groupBy(*keys)
        .agg(count("*").alias("n_listings"), estimates.alias("estimates"))
        .selectExpr(
            *keys,
            "n_listings",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )


def _fit_price_model(store: Store, train_df: DataFrame) -> None:
    """Fit and save a regression of log price on property features, plus per-location effects."""
    features = ", ".join(
        f"CAST({sql} AS double) AS {name}" for name, sql in _HOME_FEATURES.items()
    )
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"),
            VectorAssembler(inputCols=list(_HOME_FEATURES), outputCol="features"),
            # Disable standardization so near-constant features get near-zero coefficients.
            LinearRegression(regParam=1e-4, standardization=False, weightCol="weight"),
        ]
    )
    labelled_df = train_df.selectExpr("*", "ln(price) AS label", "1D AS weight")
    # A synthetic row with negligible weight lets the model fit when the training set is empty.
    prior_df = store.spark.sql(
        f"SELECT 1000 AS area_sqft, {math.log(_FALLBACK_PRICE)}D AS label, 1e-6 AS weight"
    )
    model = pipeline.fit(union_all([labelled_df, prior_df]))
    store.write_model("models/price/home", model)

    residuals = (
        model.transform(labelled_df)
        .groupBy(*_LOCATION_LEVELS)
        .agg(count("*").alias("n"), expr("sum(label - prediction) AS excess"))
    )
    regions = residuals.groupBy("region").agg(
        expr(f"sum(excess) / (sum(n) + {_PRIOR_WEIGHT}D) AS region_level")
    )
    regions = store.write("models/price/region", regions)
    effect_sql = f"(excess + {_PRIOR_WEIGHT}D * region_level) / (n + {_PRIOR_WEIGHT}D)"
    towns = lookup(residuals, regions, "region").selectExpr(
        "town", f"{effect_sql} AS town_level"
    )
    store.write("models/price/town", towns)


def _predict_prices(store: Store, listings: DataFrame) -> DataFrame:
    scored_df = PipelineModel.load(store.location("models/price/home")).transform(
        listings
    )
    for level in _LOCATION_LEVELS:
        scored_df = lookup(
            scored_df, store.read(f"models/price/{level}"), level, "left"
        )
    log_price = f"round(prediction + coalesce(town_level, region_level, 0), {_LOG_PRICE_DECIMALS})"
    clamped_log_price = (
        f"greatest(least({log_price}, {_MAX_LOG_PRICE}), -{_MAX_LOG_PRICE})"
    )
    return scored_df.selectExpr(
        "_id", "price", f"exp({clamped_log_price}) AS predicted_price"
    )


def listing_price_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Train on listings created before ``train_before`` (UTC) and predict newer ones' sale prices.

    The base price from size, type and room counts is scaled by a town effect, falling back to the
    region effect for unseen towns. Effects are stored in lookup tables to support any number of
    towns. The model is saved under ``models/price`` and reloaded for scoring. Columns: ``_id,
    price, predicted_price``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    country, state, city = (
        fold_case_and_accents(trim(f"address.{field}"))
        for field in ("country", "state", "city")
    )
    sales = (
        source.rows(LISTINGS)
        .filter(
            f"status IN ('FOR_SALE', 'SOLD') AND price > 0 AND {_FINITE_PRICE} AND area_sqft > 0"
        )
        .select(
            *(
                "_id",
                "price",
                "type",
                "area_sqft",
                "bedrooms",
                "bathrooms",
                "created_at",
            ),
            array_size("amenities").alias("extras"),
            concat_ws("/", country, state).alias("region"),
            concat_ws("/", country, state, city).alias("town"),
        )
    )
    is_training_row = col("created_at") < timestamp_literal(train_before)
    _fit_price_model(store, sales.filter(is_training_row))
    return _predict_prices(store, sales.filter(~is_training_row))
