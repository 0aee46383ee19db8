"""Machine learning models trained on historical reservations and orders."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from mortise.functions.clock import (
    timestamp_literal,
    duration_to_micros,
    timestamp_ntz_to_micros,
)
from mortise.functions.text import fold_case_and_accents
from mortise.operators.joins import lookup
from mortise.operators.recommend import recommend
from mortise.schemas.restaurant import (
    DINERS,
    FOOD_ORDERS,
    MENU_ITEMS,
    ORDER_ITEMS,
    RESERVATIONS,
)
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders

SETTLED_STATUSES = ("CANCELLED", "SEATED", "COMPLETED")

# A party size outside this range, or a negative lead time, says nothing about the true value.
# Each case gets its own indicator feature so that it does not bias the coefficient.
_VALID_PARTY_SIZE_CONDITION = "party_size BETWEEN 1 AND 30"
_BOOKING_FEATURES = {
    "log_lead": "log1p(greatest(lead_days, 0))",
    "entered_late": "lead_days < 0",
    "party": f"IF({_VALID_PARTY_SIZE_CONDITION}, party_size, 0)",
    "odd_party": f"NOT {_VALID_PARTY_SIZE_CONDITION}",
}

# Partial sums merge in nondeterministic order, so a fit's last digits vary. Round them off.
_PROBABILITY_DECIMALS = 6


def _build_cancellation_pipeline() -> Pipeline:
    features_sql = ", ".join(
        f"CAST({expr} AS double) AS {name}" for name, expr in _BOOKING_FEATURES.items()
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
            VectorAssembler(inputCols=list(_BOOKING_FEATURES), outputCol="features"),
            LogisticRegression(family="binomial", regParam=1e-3, maxIter=30),
        ]
    )


def reservation_cancellation_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = datetime(2025, 8, 1),
) -> DataFrame:
    """Predict a reservation's cancellation probability from its lead time and party size.

    Fits a logistic regression on settled reservations created before ``train_before`` (UTC) and
    saves it as ``models/cancellation``. The saved model then scores the settled reservations
    created since. Columns: ``id, cancelled, probability``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    status = fold_case_and_accents(col("status"))
    lead_micros = timestamp_ntz_to_micros(col("reserved_at")) - unix_micros(
        "created_at"
    )
    bookings = materialize(
        source.rows(RESERVATIONS, "reserved_at", "party_size", "status", "created_at")
        .dropna()
        .filter(status.isin(*SETTLED_STATUSES))
        .select(
            "id",
            "party_size",
            (lead_micros / duration_to_micros(timedelta(days=1))).alias("lead_days"),
            (status == "CANCELLED").alias("cancelled"),
            (col("created_at") < timestamp_literal(train_before)).alias("for_training"),
        )
    )
    training = bookings.filter("for_training").selectExpr(
        "party_size", "lead_days", "CAST(cancelled AS double) AS label"
    )
    # One synthetic row per class (Laplace smoothing) keeps the fit defined for any training set.
    prior = spark.range(2).selectExpr(
        "2 AS party_size", "1D AS lead_days", "double(id) AS label"
    )
    fitted_model = _build_cancellation_pipeline().fit(training.unionByName(prior))
    model = PipelineModel.load(store.write_model("models/cancellation", fitted_model))

    probability = F.round(vector_to_array("probability")[1], _PROBABILITY_DECIMALS)
    return model.transform(bookings.filter("NOT for_training")).select(
        "id", "cancelled", probability.alias("probability")
    )


def dish_recommendations(
    spark: SparkSession,
    input_dir: str,
    *,
    train_before: datetime = datetime(2025, 9, 1),
    k: int = 5,
) -> DataFrame:
    """Recommend the top ``k`` available dishes that each customer has not ordered, best first.

    Uses item-based collaborative filtering on orders created before ``train_before`` (UTC).
    Columns: ``customer_id, position, menu_item_id``.
    """
    source = Source(spark, input_dir)
    orders = source.rows(FOOD_ORDERS).filter(
        col("created_at") < timestamp_literal(train_before)
    )
    orders = orders.selectExpr("id AS order_id", "customer_id AS user")
    orders = lookup(orders, source.keys(DINERS, "user"), "user", "left_semi")
    lines = source.delivered(ORDER_ITEMS).selectExpr("order_id", "menu_item_id AS item")
    menu = source.rows(MENU_ITEMS).selectExpr("id AS item", "available AS offered")
    recommendations = recommend(lookup(lines, orders, "order_id"), menu, k)
    return recommendations.toDF("customer_id", "position", "menu_item_id")
