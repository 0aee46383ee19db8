"""Ranked full-text search, by direct scan or through an inverted index.

A field adds ``0.5 + 0.5 * tf / n_tokens`` to a document's score for each distinct query term it
contains (the augmented term frequency of Salton and Buckley, 1988). The score needs no corpus-wide
statistics, so an index can be updated incrementally, one document at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    sort_array,
    transform,
)

from mortise.functions.columns import with_costly_column
from mortise.functions.text import search_terms, strip_accents
from mortise.operators.ordering import top_k_per_group, rounded_for_ranking

# Tokenizes text into terms. Each term, excluding its last two letters, must be a prefix of the
# lowercased, accent-stripped word it came from.
Analyser = Callable[[Column], Column]

POSTING_KEY = ("term", "_id", "field")
GAIN = "0.5D + 0.5D * tf / n_tokens"
SCORE_DECIMALS = 9


def extract_search_terms(
    spark: SparkSession, query: str, analyser: Analyser = search_terms
) -> list[str]:
    """Return the distinct terms of a query, tokenized by the same expression as the documents."""
    return sorted(set(spark.sql("SELECT 1").select(analyser(lit(query))).first()[0]))


def match_text(
    df: DataFrame, fields: Sequence[str], query: str, analyser: Analyser = search_terms
) -> DataFrame:
    """Keep the rows that match any term of ``query``, adding ``matched_terms`` and ``score``.

    This is one scan without a shuffle, and the cheapest way to run a single query. A prefilter on
    term prefixes avoids tokenizing rows that cannot match.
    """
    query_terms = extract_search_terms(df.sparkSession, query, analyser)
    prefix_pattern = "|".join(term[:-2] or term[0] for term in query_terms)
    may_match = strip_accents(lower(concat_ws(" ", *fields))).rlike(prefix_pattern)
    terms = transform(array(*fields), lambda text: analyser(text))
    hits = transform(
        "_terms", lambda tokens: F.filter(tokens, lambda term: term.isin(query_terms))
    )
    score_expr = " + ".join(
        f"(0.5D * size(array_distinct(_hits[{index}])) "
        f"+ 0.5D * size(_hits[{index}]) / greatest(size(_terms[{index}]), 1))"
        for index in range(len(fields))
    )
    return (
        df.filter(may_match)
        .transform(with_costly_column, "_terms", terms)
        .transform(with_costly_column, "_hits", hits)
        .withColumn("matched_terms", expr("size(array_distinct(flatten(_hits)))"))
        .filter("matched_terms > 0")
        .select(*df.columns, "matched_terms", expr(score_expr).alias("score"))
    )


def build_postings(
    df: DataFrame, fields: Sequence[str], analyser: Analyser = search_terms
) -> DataFrame:
    """Return ``(term, _id, field, tf, n_tokens)`` for each distinct term of each field.

    Term frequencies are computed as run lengths in the field's sorted terms to avoid a shuffle.
    """
    texts = df.unpivot("_id", list(fields), "field", "text")
    tokenized = with_costly_column(texts, "terms", sort_array(analyser(col("text"))))
    run_ends_expr = (
        "filter(sequence(1, size(terms)), i -> NOT get(terms, i) <=> get(terms, i - 1))"
    )
    runs_expr = (
        "transform(ends, (i, run) -> "
        "struct(terms[i - 1] AS term, i - coalesce(get(ends, run - 1), 0) AS tf))"
    )
    return (
        tokenized.filter("size(terms) > 0")
        .transform(with_costly_column, "ends", run_ends_expr)
        .selectExpr("_id", "field", "size(terms) AS n_tokens", "terms", "ends")
        .transform(with_costly_column, "runs", runs_expr)
        .selectExpr("_id", "field", "n_tokens", "inline(runs)")
        .select(*POSTING_KEY, "tf", "n_tokens")
    )


def score_postings(postings: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate matching postings into one ``score`` per ``_id`` and any ``group_by`` columns."""
    return postings.groupBy(*group_by, "_id").agg(expr(f"sum({GAIN}) AS score"))


def search_index(
    postings: DataFrame, query: str, analyser: Analyser = search_terms
) -> DataFrame:
    """Return ``(_id, score)`` for one query, reading a stored index only for the query's terms."""
    query_terms = extract_search_terms(postings.sparkSession, query, analyser)
    return score_postings(postings.filter(col("term").isin(query_terms)))


def find_top_matches(postings: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Score all matches of each distinct ``search``, then apply :func:`select_top_scores`."""
    query_terms = queries.withColumn(
        "term", explode(array_distinct(search_terms(col("search"))))
    )
    # Shuffle each posting once rather than once per query; each task emits only its top scores.
    matched_postings = postings.join(query_terms, "term", "left_semi").repartition(
        "_id"
    )
    return select_top_scores(
        score_postings(matched_postings.join(query_terms, "term"), "search"), k
    )


def select_top_scores(scores: DataFrame, k: int) -> DataFrame:
    """Return ``(search, position, _id, score)`` for the top ``k`` documents per query.

    Scores are compared at ``SCORE_DECIMALS`` decimal places, so that floating-point summation order
    cannot affect the ranking. Ties are broken by ascending ``_id``.
    """
    order_by = [rounded_for_ranking("score", SCORE_DECIMALS).desc(), "_id"]
    return top_k_per_group(scores, k, ["search"], order_by).select(
        "search", "position", "_id", "score"
    )


def diff_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the postings that differ, with their ``change``: added, removed or changed."""
    old_renamed = old.withColumnsRenamed({"tf": "old_tf", "n_tokens": "old_n_tokens"})
    change_expr = """CASE
        WHEN old_tf IS NULL THEN 'added'
        WHEN tf IS NULL THEN 'removed'
        WHEN tf <> old_tf OR n_tokens <> old_n_tokens THEN 'changed'
    END AS change"""
    return (
        new.join(old_renamed, list(POSTING_KEY), "full")
        .selectExpr(*POSTING_KEY, change_expr, "tf", "n_tokens")
        .filter("change IS NOT NULL")
    )
