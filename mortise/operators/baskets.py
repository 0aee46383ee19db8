"""Market basket analysis: item co-occurrence counts and frequent pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from mortise.operators.joins import lookup, union_all
from mortise.sources.scratch import materialize

ITEMS_PER_SHELF = 1024

_BITS_IN_MASK = 63


def count_cooccurrences(basket_items_df: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b, n_baskets)``, ``item_a < item_b``, for items that share a basket.

    ``basket_items_df`` holds distinct ``(basket, item)`` rows. Only those in ``items`` are counted.

    Items are hashed into buckets (``shelf``) of about ``ITEMS_PER_SHELF``, and each basket is
    grouped by bucket, so array sizes stay bounded for large baskets. The co-occurrence matrix is
    then computed in tiles, one per pair of buckets. Identical tiles are merged first, and a tile's
    pairs feed directly into map-side aggregation, so only partial counts are shuffled, never a
    basket's exploded pairs.
    """
    n_buckets = max(-(-items.count() // ITEMS_PER_SHELF), 1)
    bucketed_df = (
        lookup(basket_items_df, items.select("item"), "item", "left_semi")
        .groupBy("basket", pmod(xxhash64("item"), lit(n_buckets)).alias("shelf"))
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    pair_dfs = [
        bucketed_df.filter("size(items) > 1")
        .groupBy("items")
        .count()
        .selectExpr("count", "items", "posexplode(items) AS (place, one)")
        .selectExpr("count", "one", "explode(slice(items, 1, place)) AS other")
    ]
    if n_buckets > 1:
        pair_dfs.append(
            bucketed_df.join(
                bucketed_df.toDF("basket", "other_shelf", "other_items"), "basket"
            )
            .filter("shelf < other_shelf")
            .groupBy("items", "other_items")
            .count()
            .selectExpr("count", "other_items", "explode(items) AS one")
            .selectExpr("count", "one", "explode(other_items) AS other")
        )
    return (
        union_all(pair_dfs)
        .groupBy(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
        .agg(F.sum("count").alias("n_baskets"))
    )


def find_frequent_pairs(basket_items_df: DataFrame, min_baskets: int) -> DataFrame:
    """Return the item pairs that share at least ``min_baskets`` baskets, with their ``lift``.

    ``basket_items_df`` has two columns, basket and item; duplicates and rows with a null are
    ignored. Lift is the ratio of a pair's observed frequency to that expected under independence.

    The support threshold allows two optimizations. Infrequent items are pruned, as they cannot be
    in a frequent pair. The ``min_baskets - 1`` largest baskets cannot make a pair frequent on their
    own, so their pairs are never generated: a per-item bitmask adds their contribution to the pairs
    found in other baskets.
    """
    basket_items_df = materialize(
        basket_items_df.toDF("basket", "item").dropna().distinct()
    )
    sizes_df = materialize(basket_items_df.groupBy("basket").count())
    n_masked_baskets = min(max(min_baskets - 1, 0), _BITS_IN_MASK)
    basket_bit = lit(0).cast("bigint")
    for i, row in enumerate(sizes_df.orderBy(desc("count")).take(n_masked_baskets)):
        basket_bit = when(col("basket") == row.basket, 1 << i).otherwise(basket_bit)

    items = basket_items_df.groupBy("item").agg(
        count("*").alias("n"), bit_or(basket_bit).alias("mask")
    )
    items = materialize(items.filter(col("n") >= min_baskets))
    lift = f"CAST(n_baskets AS double) * {sizes_df.count()} / (CAST(n_a AS double) * n_b) AS lift"
    return (
        count_cooccurrences(basket_items_df.filter(basket_bit == 0), items)
        .join(items.toDF("item_a", "n_a", "mask_a"), "item_a")
        .join(items.toDF("item_b", "n_b", "mask_b"), "item_b")
        .withColumn("n_baskets", expr("n_baskets + bit_count(mask_a & mask_b)"))
        .filter(col("n_baskets") >= min_baskets)
        .selectExpr("item_a", "item_b", "n_baskets", lift)
    )
