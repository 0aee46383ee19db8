"""Top-k retrieval with block-max pruning (based on Ding and Suel, 2011).

Documents are hashed into small blocks, and the index stores each term's maximum score contribution
per block. Summing these over a search's terms gives an upper bound for the block. The blocks with
the highest bounds are scored first, and the rest only if their bound reaches the k-th best score.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from mortise.functions.text import search_terms
from mortise.operators.joins import lookup
from mortise.operators.ordering import top_k_per_group
from mortise.operators.text_search import (
    GAIN,
    SCORE_DECIMALS,
    Analyser,
    select_top_scores,
)
from mortise.sources.ranges import RangedTable
from mortise.sources.scratch import materialize

DOCUMENTS_PER_BLOCK = 16
RANGE_PARTITION_COLUMNS = ("term", "entry")

_INITIAL_BLOCKS_PER_MATCH = 4


def build_block_postings(postings_df: DataFrame, n_documents: int) -> DataFrame:
    """Pack postings as ``(term, entry, best, gains)``, where ``entry`` is ``(term, block)``."""
    block_id = pmod(
        xxhash64("_id"), lit(max(ceil(n_documents / DOCUMENTS_PER_BLOCK), 1))
    )
    gains_df = (
        postings_df.withColumn("block", block_id)
        .repartition("term", "block")
        .groupBy("term", "block", "_id")
        .agg(expr(f"sum({GAIN}) AS gain"))
    )
    blocks_df = gains_df.groupBy("term", "block").agg(
        F.max("gain").alias("best"), collect_list(struct("_id", "gain")).alias("gains")
    )
    return blocks_df.select(
        "term", struct("term", "block").alias("entry"), "best", "gains"
    )


def _score_blocks(index: RangedTable, blocks_df: DataFrame) -> DataFrame:
    entries_df = blocks_df.select("search", explode("entries").alias("entry"))
    postings_df = lookup(
        entries_df, index.rows_for("entry", entries_df.select("entry")), "entry"
    )
    gains_df = postings_df.select("search", inline("gains"))
    return materialize(
        gains_df.groupBy("search", "_id").agg(F.sum("gain").alias("score"))
    )


def find_top_k_candidates(
    index: RangedTable, searches_df: DataFrame, k: int, analyse: Analyser = search_terms
) -> DataFrame:
    """Return ``(search, _id, score)`` for a superset of each search's top ``k`` matches."""
    terms_df = searches_df.withColumn(
        "term", explode(array_distinct(analyse(col("search"))))
    )
    bounds_df = materialize(
        lookup(index.rows_for("term", terms_df.select("term")), terms_df, "term")
        .groupBy("search", "entry.block")
        .agg(F.sum("best").alias("bound"), collect_list("entry").alias("entries"))
    )
    order_by = [desc("bound"), "block"]
    initial_blocks_df = materialize(
        top_k_per_group(bounds_df, k * _INITIAL_BLOCKS_PER_MATCH, ["search"], order_by)
    )
    initial_scores_df = _score_blocks(index, initial_blocks_df)

    # Every block contains a match, so a search with unscored blocks already has a k-th best score.
    thresholds_df = (
        select_top_scores(initial_scores_df, k)
        .filter(col("position") == k)
        .select("search", "score")
    )
    remaining_df = lookup(
        bounds_df.join(initial_blocks_df, ["search", "block"], "left_anti"),
        thresholds_df,
        "search",
    )
    meets_threshold = col("bound") >= col("score") - 2 * 10.0**-SCORE_DECIMALS
    return initial_scores_df.union(
        _score_blocks(index, materialize(remaining_df.filter(meets_threshold)))
    )
