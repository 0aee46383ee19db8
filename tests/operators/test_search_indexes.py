"""Tests for indexed text search against exhaustive search and scoring."""

import random
import re
import unicodedata
from itertools import groupby

from mortise import Source
from mortise.operators import block_max, text_search
from mortise.operators.script_search import build_gram_postings, search_grams
from mortise.plans.estate.search import search_text_index, top_matches_from_index
from mortise.schemas.estate import LISTINGS, SEARCHED_FIELDS
from mortise.sources.ranges import RangedTable
from tests.support.documents import stored_listing
from tests.support.frames import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    collect_tuples,
)
from tests.support.inputs import make_input, oid


def is_unspaced(text: str) -> bool:
    return 0x3005 <= ord(text[0]) <= 0x9FFF


def reference_tokenize(text: str | None) -> list[str]:
    normalized = unicodedata.normalize("NFD", (text or "").lower())
    unaccented = "".join(
        c for c in normalized if not unicodedata.category(c).startswith("M")
    )
    runs = (
        run
        for word in re.findall(r"[^\W_]+", unaccented)
        for _, run in groupby(word, is_unspaced)
    )
    return list(map("".join, runs))


def count_occurrences(term: str, tokens: list[str]) -> int:
    if is_unspaced(term):
        return sum(
            token.startswith(term, start)
            for token in tokens
            for start in range(len(token))
        )
    return tokens.count(term)


def test_ngram_search_matches_brute_force_across_scripts(spark, store):
    rng = random.Random(1)
    parts = [*"庭園の家" * 6, *"がか々、 ", "Сад", "CAFÉ", "cafe", "3", "αυλή", "حديقة"]

    def random_text(length: int) -> str:
        return "".join(rng.choices(parts, k=length))

    rows = [(n, random_text(5), random_text(40)) for n in range(60)]
    rows += [(60, None, ""), (61, "庭", "園"), (62, "家" * 20_000, None)]
    queries = [
        *(random_text(n % 6 + 1) for n in range(90)),
        "",
        "、",
        "家家家",
        "сад САД café 庭園",
    ]
    expected = []
    for query in set(queries):
        for key, *fields in rows:
            tokens = [token for field in fields for token in reference_tokenize(field)]
            if any(
                hits := [
                    count_occurrences(term, tokens)
                    for term in set(reference_tokenize(query))
                ]
            ):
                expected.append((query, key, sum(map(bool, hits)), sum(hits)))

    documents_df = spark.createDataFrame(
        rows, "id int, title string, description string"
    )
    index = store.write_clustered(
        "grams", build_gram_postings(documents_df, "id", SEARCHED_FIELDS), ["term"]
    )
    result_df = search_grams(index, "id", queries)
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert "PushedFilters: [In(term" in get_physical_plan(result_df)
    assert search_grams(index, "id", []).isEmpty()


def test_block_max_pruning_returns_same_top_ten_from_fewer_candidates(
    spark, store, data_dir
):
    sample_dir = str(data_dir / "sf0.1")
    top_matches_from_index(spark, sample_dir, store.root)
    index = RangedTable.of(
        store, "indexes/blocks_plain", block_max.RANGE_PARTITION_COLUMNS
    )
    queries = [
        "garden",
        "garden modern",
        "quiet pool terrace",
        "the",
        "nosuchword",
        "modern nosuchword",
    ]
    queries_df = spark.createDataFrame(zip(queries), "search string")
    documents_df = Source(spark, sample_dir).spread(LISTINGS, *SEARCHED_FIELDS)
    ranked = text_search.find_top_matches(
        text_search.build_postings(documents_df, SEARCHED_FIELDS), queries_df, 10**6
    )
    ranked, candidates_df = collect_tuples(ranked), block_max.find_top_k_candidates(
        index, queries_df, 10
    )

    assert_same_rows(
        collect_tuples(text_search.select_top_scores(candidates_df, 10)),
        [r for r in ranked if r[1] <= 10],
    )
    assert candidates_df.count() < len(ranked) / 4


def test_stored_index_supports_stemming(spark, store, tmp_path):
    listings = [
        stored_listing(1, description="Gardens"),
        stored_listing(2, description="Guarded"),
    ]
    input_dir = make_input(tmp_path, listings=listings)
    result_df = search_text_index(
        spark, input_dir, store.root, search="gardening", analyser="english"
    )
    assert collect_sorted_rows(result_df, "_id") == [(oid(1),)]
