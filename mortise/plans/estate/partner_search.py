"""Multilingual full-text search over partner agency listings."""

from pyspark.sql import DataFrame, SparkSession

from mortise.operators.script_search import build_gram_postings, search_grams
from mortise.plans.layouts import ensure_clustered_table
from mortise.schemas.estate import PARTNER_LISTINGS, SEARCHED_FIELDS
from mortise.sources.scratch import materialize, scratch_scope
from mortise.sources.source import open_folders

INDEX_PATH = "indexes/partner_text"
DEFAULT_SEARCHES = (
    "庭園",
    "駐車場 家",
    "庭園のある家",
    "静かな家",
    "園駐",
    "САД αυλη",
    "jardin حديقة 二階建て",
)


def search_any_script(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    searches: tuple[str, ...] = DEFAULT_SEARCHES,
) -> DataFrame:
    """Search partner listings in any script, matching Japanese and Chinese words as substrings.

    Matching is case- and accent-insensitive, with no stemming or stop word removal. Writes a
    reusable n-gram index to ``indexes/partner_text`` if it is missing or stale, then queries it.
    Columns: ``search, id, matched_words`` (the distinct search words found) and ``n_hits``
    (their occurrences in title and description).
    """
    source, store = open_folders(spark, input_dir, output_dir)

    def materialize_postings() -> DataFrame:
        # Clustering samples its input first, so materialize to avoid tokenizing twice.
        return materialize(
            build_gram_postings(source.spread(PARTNER_LISTINGS), "id", SEARCHED_FIELDS)
        )

    with scratch_scope(spark):
        index = ensure_clustered_table(
            source,
            store,
            INDEX_PATH,
            [PARTNER_LISTINGS],
            materialize_postings,
            ["term", "id"],
        )
    return search_grams(index, "id", searches)
