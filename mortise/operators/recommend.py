"""Item recommendations from user history, using item-based collaborative filtering.

Item similarity is the cosine similarity of two items' user sets. An item's score for a user is the
sum of its similarities to the items in that user's history (Deshpande and Karypis, 2004). Ties go
to the more popular item. Similarities are scaled to integers, so the sums are exact and the
recommendations do not depend on how the data is partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc

from mortise.operators.baskets import count_cooccurrences
from mortise.operators.joins import lookup
from mortise.operators.keys import assign_ids
from mortise.operators.ordering import top_k_per_group
from mortise.sources.scratch import materialize

# Up to this many items, the similarities are broadcast as a dense matrix of at most 32 MiB.
MAX_MATRIX_ITEMS = 2048

_SCALE = 1_000_000
_USER_BATCH_SIZE = 1024


def _compute_item_similarities(history: DataFrame, items: DataFrame) -> DataFrame:
    user_counts = items.select("rank", "n_users")
    return (
        count_cooccurrences(
            history.toDF("basket", "item"), user_counts.toDF("item", "n_users")
        )
        .join(user_counts.toDF("item_a", "n_a"), "item_a")
        .join(user_counts.toDF("item_b", "n_b"), "item_b")
        .selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (had, rank)",
            f"ceil({_SCALE}D * n_baskets / sqrt(n_a) / sqrt(n_b)) AS weight",
        )
    )


def _recommend_by_matrix(
    history: DataFrame, items: DataFrame, similarities: DataFrame, k: int
) -> DataFrame:
    is_offered = np.array(
        [row.offered for row in sorted(items.select("rank", "offered").collect())]
    )
    weights = np.zeros((len(is_offered), len(is_offered)))
    seen_rank, candidate_rank, weight = (
        column.to_numpy() for column in similarities.toArrow().columns
    )
    weights[seen_rank, candidate_rank] = weight
    broadcast_weights = history.sparkSession.sparkContext.broadcast(weights)

    def recommend_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _USER_BATCH_SIZE):
                users = batch.iloc[start : start + _USER_BATCH_SIZE]
                user_indices = np.arange(len(users))
                is_seen = np.zeros((len(users), len(is_offered)), bool)
                is_seen[
                    user_indices.repeat(users["n_had"]),
                    np.concatenate(users["had"].values),
                ] = True
                scores = np.where(
                    is_offered & ~is_seen,
                    is_seen.astype(float) @ broadcast_weights.value,
                    -1,
                )
                for position in range(1, k + 1):
                    top_items = scores.argmax(axis=1)
                    recommendations = pd.DataFrame(
                        {"user": users["user"], "position": position, "rank": top_items}
                    )
                    yield recommendations[scores[user_indices, top_items] >= 0]
                    scores[user_indices, top_items] = -1

    user_histories = history.groupBy("user").agg(
        collect_list("had").alias("had"), count("*").alias("n_had")
    )
    return user_histories.mapInPandas(
        recommend_partition, "user bigint, position int, rank bigint"
    )


def _recommend_by_join(
    history: DataFrame, items: DataFrame, similarities: DataFrame, k: int
) -> DataFrame:
    # Offered items are ranked first, so the first (history size + k) ranks always include the top k
    # unseen items. These are the fallback when too few items are similar to the user's history.
    fallback_candidates = (
        history.groupBy("user")
        .count()
        .selectExpr(
            "user", f"explode(sequence(0, count + {k} - 1)) AS rank", "0L AS weight"
        )
    )
    candidates = (
        lookup(history, similarities, "had")
        .drop("had")
        .unionByName(fallback_candidates)
    )
    scores = (
        candidates.where(col("rank") < items.where("offered").count())
        .groupBy("user", "rank")
        .agg(F.sum("weight").alias("score"))
        .join(history.toDF("user", "rank"), ["user", "rank"], "left_anti")
    )
    return top_k_per_group(scores, k, ["user"], [desc("score"), "rank"])


def recommend(history: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    """Return ``(user, position, item)`` for each user's top ``k`` unseen, offered items.

    ``history`` has the integer columns ``user`` and ``item`` and may contain duplicates.
    ``catalogue`` has one row per ``item`` with a boolean ``offered``; unlisted items are ignored.
    Every offered item is considered for every user. The matrix and join strategies give identical
    results.
    """
    interactions = lookup(history, catalogue.select("item"), "item", "left_semi")
    interactions = materialize(interactions.select("user", "item").distinct())
    popularity = interactions.groupBy("item").agg(count("*").alias("n_users"))
    items = catalogue.join(popularity, "item", "left").fillna(
        {"n_users": 0, "offered": False}
    )
    items = assign_ids(items, -1, [desc("offered"), desc("n_users"), "item"], "rank")

    ranked_history = lookup(interactions, items, "item").selectExpr(
        "user", "rank AS had"
    )
    strategy = (
        _recommend_by_matrix
        if items.count() <= MAX_MATRIX_ITEMS
        else _recommend_by_join
    )
    recommendations = strategy(
        ranked_history, items, _compute_item_similarities(ranked_history, items), k
    )
    return lookup(recommendations, items, "rank").select("user", "position", "item")
