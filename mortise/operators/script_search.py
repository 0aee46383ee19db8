"""Full-text search in any script, including those written without spaces between words.

In space-delimited scripts, each word is one term. Japanese and Chinese text has no explicit word
boundaries, so it is indexed as character unigrams and bigrams with their positions. A query word
of any length matches wherever its covering bigrams occur at the expected offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    split,
    when,
)

from mortise.functions.columns import with_costly_column
from mortise.functions.text import strip_accents

# Iteration marks, kana and the unified ideographs.
_UNSPACED_CHAR_RANGE = r"\x{3005}-\x{9FFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{N}}&&[{_UNSPACED_CHAR_RANGE}]]+|[\p{{L}}\p{{N}}&&[^{_UNSPACED_CHAR_RANGE}]]+"


def tokenize_by_script(text: Column) -> Column:
    """Lowercase, strip accents and split into alphanumeric runs of spaced or unspaced script."""
    return regexp_extract_all(strip_accents(lower(text)), lit(_WORD_PATTERN), 0)


def _with_units(words: DataFrame) -> DataFrame:
    """Add the array ``units``: the characters of an unspaced ``word``, otherwise the whole word."""
    is_unspaced = col("word").rlike(f"^[{_UNSPACED_CHAR_RANGE}]")
    units = when(is_unspaced, split("word", "")).otherwise(array("word"))
    return with_costly_column(words, "units", units)


def build_gram_postings(
    documents: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return ``(term, key, field, word_no, offset)`` per term occurrence, without a shuffle."""
    texts = documents.unpivot(key, list(fields), "field", "text")
    numbered_words = posexplode(tokenize_by_script(col("text"))).alias(
        "word_no", "word"
    )
    ngrams_sql = (
        "transform(units, (unit, n) -> array(unit, concat(unit, get(units, n + 1))))"
    )
    return (
        _with_units(texts.select(key, "field", numbered_words))
        .selectExpr(
            key, "field", "word_no", f"posexplode({ngrams_sql}) AS (offset, terms)"
        )
        .selectExpr("explode(terms) AS term", key, "field", "word_no", "offset")
        .filter("term IS NOT NULL")
    )


def search_grams(postings: DataFrame, key: str, queries: Sequence[str]) -> DataFrame:
    """Return ``(search, key, matched_words, n_hits)`` for documents matching any word of a query.

    Unspaced words match as substrings, including overlapping occurrences; other words must match a
    whole token. Only the query terms are read from a stored index, and a word shared by several
    queries is looked up once.
    """
    distinct_queries = array_distinct(lit(list(queries)).cast("array<string>"))
    query_words = postings.sparkSession.sql("SELECT 1").select(
        explode(distinct_queries).alias("search")
    )
    query_words = query_words.withColumn(
        "word", explode(array_distinct(tokenize_by_script(col("search"))))
    )
    # Every second bigram is enough to cover a word; odd lengths also need the final bigram.
    offsets_sql = "transform(sequence(0, size(units) - 1, 2), n -> greatest(least(n, size(units) - 2), 0))"
    query_ngrams = (
        _with_units(query_words.select("word").distinct())
        .selectExpr(
            "*", f"explode({offsets_sql}) AS shift", "ceil(size(units) / 2) AS n_terms"
        )
        .selectExpr(
            "word",
            "n_terms",
            "shift",
            "array_join(slice(units, shift + 1, 2), '') AS term",
        )
    )
    terms = sorted({row.term for row in query_ngrams.collect()})
    hits = (
        postings.filter(col("term").isin(terms))
        .join(query_ngrams, "term")
        .groupBy("word", "n_terms", key, "field", "word_no", expr("offset - shift"))
        .count()
        .filter("count = n_terms")
    )
    return (
        hits.groupBy("word", key)
        .count()
        .join(query_words, "word")
        .groupBy("search", key)
        .agg(expr("int(count(*)) AS matched_words"), expr("sum(count) AS n_hits"))
    )
