"""Full-text search over listing titles and descriptions.

Text is tokenized by :func:`mortise.functions.text.search_terms`, so matching ignores case, accents,
plurals and the order of the search terms. See :mod:`mortise.operators.text_search` for
scoring.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, struct

from mortise.functions.stemming import english_terms
from mortise.functions.text import words
from mortise.operators import admission, block_max, text_search
from mortise.operators.documents import parse_valid_documents
from mortise.operators.merge import get_latest_values, update_by_key
from mortise.plans.estate.arrivals import to_export_format
from mortise.plans.estate.indexes import ANALYSERS, text_index
from mortise.plans.layouts import ensure_clustered_table
from mortise.schemas.estate import LISTING_EDIT, LISTINGS, SEARCHED_FIELDS, TEXT_SEARCH
from mortise.schemas.requests import APP_REQUESTS
from mortise.sources.ranges import RangedTable
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

DEFAULT_SEARCH = "garden modern"

_HIT_COLUMNS = ("_id", "title", "status", "price", "matched_terms", "score")


def sort_by_score(matches: DataFrame) -> DataFrame:
    """Sort listings by descending score, breaking ties by ``_id``."""
    return matches.orderBy(desc("score"), "_id")


def write_matches(store: Store, matches: DataFrame) -> None:
    """Export the full matching listings as JSON, sorted by descending score."""
    store.write_json(
        "reports/search_properties", to_export_format(sort_by_score(matches))
    )


def search_properties(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    search: str = DEFAULT_SEARCH,
) -> DataFrame:
    """Return listings of any status that match any search term, sorted by descending score.

    Writes each full listing and its score as nested JSON to ``reports/search_properties``.
    Columns: ``_id, title, status, price, matched_terms, score``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    matches = materialize(
        text_search.match_text(source.spread(LISTINGS), SEARCHED_FIELDS, search)
    )
    write_matches(store, matches.drop("matched_terms"))
    return sort_by_score(matches.select(*_HIT_COLUMNS))


def search_with_english_stemming(
    spark: SparkSession, input_dir: str, *, search: str = "gardening modern"
) -> DataFrame:
    """Search listings with English stemming and stop word removal: "gardening" matches "gardens".

    Columns, sorted by descending score: ``_id, title, status, price, matched_terms, score``.
    """
    listings = Source(spark, input_dir).spread(
        LISTINGS, *SEARCHED_FIELDS, "status", "price"
    )
    initials = {
        word[0] for word in text_search.extract_search_terms(spark, search, words)
    }
    analyse = partial(english_terms, initials=sorted(initials))
    matches = text_search.match_text(listings, SEARCHED_FIELDS, search, analyse)
    return sort_by_score(materialize(matches.select(*_HIT_COLUMNS)))


def text_postings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the text index over all titles and descriptions, and write it to ``indexes/text``.

    Columns: ``term, _id, field, tf, n_tokens``, where ``tf`` counts the term in that field of that
    listing, and ``n_tokens`` all the field's terms.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    fingerprint = source.fingerprint([LISTINGS])
    return text_index(store).build(
        source.spread(LISTINGS, *SEARCHED_FIELDS), fingerprint
    )


def search_text_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    search: str = DEFAULT_SEARCH,
    analyser: str = "plain",
) -> DataFrame:
    """Query the text index in the output directory, refreshing it first if it is stale.

    If the listing files are unchanged, only the query terms' postings are read and no text is
    scanned. Otherwise, changed listings are reindexed first. The "english" ``analyser`` uses its
    own fully stemmed index. Columns, by descending score: ``_id, title, status, price, score``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    fingerprint = source.fingerprint([LISTINGS])
    postings = text_index(store, analyser).follow(
        source.spread(LISTINGS, *SEARCHED_FIELDS), fingerprint
    )
    scores = text_search.search_index(postings, search, ANALYSERS[analyser])
    return sort_by_score(
        source.rows(LISTINGS, "title", "status", "price").join(scores, "_id")
    )


def _get_text_edits(source: Source) -> DataFrame:
    """Return the listings with edited text fields, keeping their previous values in ``old``."""
    validated = admission.judge_payloads(
        source.requests(LISTINGS.name, "UPDATE"), LISTING_EDIT
    )
    text_edits = admission.accepted(validated).dropna(how="all", subset=SEARCHED_FIELDS)
    originals = source.rows(LISTINGS, *SEARCHED_FIELDS).withColumn("old", struct("*"))
    changes = get_latest_values(text_edits, "_id", SEARCHED_FIELDS)
    return materialize(
        update_by_key(originals, changes, "_id", SEARCHED_FIELDS, how="inner")
    )


def refresh_text_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally apply listing edits to the text index, analysing only the edited text.

    Writes the base index to ``indexes/text`` if it is missing, then adds the edits as a small delta
    without rewriting other postings. Columns, for each posting that differs:
    ``term, _id, field, change`` (added, removed or changed) and the new ``tf, n_tokens``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    old_fingerprint = source.fingerprint([LISTINGS])
    new_fingerprint = f"edited-{source.fingerprint([LISTINGS, APP_REQUESTS])}"
    index = text_index(store)
    edited = _get_text_edits(source)
    if not index.is_current(new_fingerprint):
        index.follow(source.spread(LISTINGS, *SEARCHED_FIELDS), old_fingerprint)
        index.update(edited.select("_id"), edited, new_fingerprint)
    return text_search.diff_postings(
        text_search.build_postings(edited.select("old.*"), SEARCHED_FIELDS),
        text_search.build_postings(edited, SEARCHED_FIELDS),
    )


def _read_saved_searches(source: Source) -> DataFrame:
    saved = parse_valid_documents(
        source.requests(LISTINGS.name, "FIND", "payload"), TEXT_SEARCH
    )
    return materialize(saved.select("search").distinct())


def batch_text_search(spark: SparkSession, input_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` matches for every saved text search in one pass over the listings.

    Duplicate queries are evaluated only once. Columns: ``search, position, _id, score``.
    """
    source = Source(spark, input_dir)
    postings = text_search.build_postings(
        source.spread(LISTINGS, *SEARCHED_FIELDS), SEARCHED_FIELDS
    )
    return text_search.find_top_matches(postings, _read_saved_searches(source), k)


def top_matches_from_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    analyser: str = "plain",
) -> DataFrame:
    """Compute the ``batch_text_search`` results from a stored index using block-max pruning.

    Writes posting blocks and their maximum scores to ``indexes/blocks_<analyser>``, unless that
    index is already up to date. Columns: ``search, position, _id, score``.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    name = f"indexes/blocks_{analyser}"
    analyse = ANALYSERS[analyser]

    def build_blocks() -> DataFrame:
        texts = source.spread(LISTINGS, *SEARCHED_FIELDS)
        postings = text_search.build_postings(texts, SEARCHED_FIELDS, analyse)
        return block_max.build_block_postings(postings, source.keys(LISTINGS).count())

    ensure_clustered_table(
        source, store, name, [LISTINGS], build_blocks, ["term", "entry.block"]
    )
    index = RangedTable.of(store, name, block_max.RANGE_PARTITION_COLUMNS)
    return text_search.select_top_scores(
        block_max.find_top_k_candidates(
            index, _read_saved_searches(source), k, analyse
        ),
        k,
    )
