"""Test the output and search results of the real estate jobs on small synthetic inputs."""

import json
import re
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover

from mortise.operators.text_search import build_postings, match_text, search_index
from mortise.plans.estate import changes, ingest, leads, lookups, search
from mortise.plans.estate.indexes import text_index
from mortise.plans.estate.load import estate_load
from mortise.schemas.estate import LISTINGS, SEARCHED_FIELDS
from mortise.sources.source import Source
from tests.support.documents import (
    ABSENT,
    make_inquiry,
    make_listing,
    point,
    stored_listing,
    user,
)
from tests.support.frames import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    collect_tuples,
)
from tests.support.inputs import NOON, hours, make_input, oid, make_request
from tests.support.plain_stemmer import stem_of


def test_load_stores_indexes_and_searches_documents(spark, store, tmp_path):
    requests = [
        make_request(1, "users INSERT", user(shoe_size=40)),
        make_request(2, "users INSERT", user()),
        make_request(3, "listings INSERT", make_listing()),
        make_request(
            4,
            "listings INSERT",
            make_listing(description="Bare", location=point(9.0, 9.0)),
        ),
        make_request(5, "inquiries INSERT", "{deliberately broken"),
    ]
    estate_load(spark, make_input(tmp_path, app_requests=requests), store.root)

    (stored_user,) = store.read("users").collect()
    assert len(stored_user["_id"]) == 24
    assert json.loads(stored_user["_unknown"]) == {"shoe_size": 40}
    assert collect_sorted_rows(store.read("quarantine/users"), "reasons") == [
        (["email: not unique"],)
    ]
    assert collect_sorted_rows(store.read("quarantine/inquiries"), "payload") == [
        ("{deliberately broken",)
    ]

    (nearby,) = spark.read.json(store.location("reports/nearby_properties")).collect()
    assert nearby.address.city == "Elmby" and nearby.distance_m == pytest.approx(
        2669.94, abs=0.01
    )
    (hit,) = spark.read.json(store.location("reports/search_properties")).collect()
    assert hit["_id"] == nearby["_id"] and hit.score == pytest.approx(1.2)
    assert hit.location.coordinates == [-0.1667, 5.6167]


@pytest.mark.parametrize(
    ("words", "matches"),
    [
        ("GARDENS", 2),
        ("garden castle garden", 2),
        ("with and", 0),
        ("parking", 0),
        ("", 0),
        ("é", 1),
    ],
)
def test_full_scan_and_index_search_return_same_scores(spark, tmp_path, words, matches):
    rows = [
        stored_listing(1),
        stored_listing(2, title="Garden, garden e", description=None),
    ]
    listings = Source(spark, make_input(tmp_path, listings=rows)).rows(LISTINGS)
    scan_scores = collect_sorted_rows(
        match_text(listings, SEARCHED_FIELDS, words), "_id", "score"
    )
    assert len(scan_scores) == matches
    assert_same_rows(
        scan_scores,
        collect_sorted_rows(
            search_index(build_postings(listings, SEARCHED_FIELDS), words)
        ),
    )


def test_stemming_matches_word_variants_at_end_of_long_text(spark, tmp_path):
    texts = ["Gardens", "word " * 5000 + "gardener", "Gardenia", "Very quiet", None]
    rows = [
        stored_listing(n, title=None, description=text) for n, text in enumerate(texts)
    ]
    input_dir = make_input(tmp_path, listings=rows)
    result = search.search_with_english_stemming(
        spark, input_dir, search="very GARDENING"
    )
    assert [row["_id"] for row in result.collect()] == [oid(0), oid(1)]


def test_stemmed_search_matches_brute_force_reference_on_sample(spark, data_dir):
    sample = data_dir / "sf0.001"
    query = "painting libraries gardening"
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    query_stems = set(map(stem_of, query.split()))
    scores = Counter()
    texts_sql = (
        "SELECT _id, strip_accents(lower(unnest([title, description]))) FROM listings"
    )
    for key, text in collect_tuples(run_sql(sample, texts_sql)):
        words = [
            word
            for word in re.findall(r"[^\W_]+", text or "")
            if word not in stop_words
        ]
        stems = Counter(map(stem_of, words))
        scores[key] += sum(
            0.5 + 0.5 * stems[stem] / len(words) for stem in query_stems & stems.keys()
        )
    result = search.search_with_english_stemming(spark, str(sample), search=query)
    assert_same_rows(collect_tuples(result, "_id", "score"), (+scores).items())


def test_index_refresh_matches_full_rebuild(spark, store, tmp_path):
    updates = [
        {"_id": oid(1), "description": "Roomy roomy loft"},
        {"_id": oid(2), "title": ""},
    ]
    input_dir = make_input(
        tmp_path,
        listings=[stored_listing(n) for n in (1, 2, 3)],
        app_requests=[
            make_request(n, "listings UPDATE", update)
            for n, update in enumerate(updates)
        ],
    )
    search.refresh_text_index(spark, input_dir, store.root)
    changes.update_listings(spark, input_dir, store.root)
    updated = store.read("listings")
    assert collect_sorted_rows(text_index(store).read()) == collect_sorted_rows(
        build_postings(updated, SEARCHED_FIELDS)
    )
    update_times = collect_sorted_rows(updated, "address.city", "updated_at")
    assert update_times == [("Elmby", NOON), ("Elmby", NOON), ("Elmby", None)]


def test_upsert_replaces_whole_documents_and_is_idempotent(spark, store, tmp_path):
    documents = [
        make_listing(_id=oid(1), bedrooms=ABSENT, view="sea"),
        make_listing(_id=oid(3)),
        make_listing(),
    ]
    requests = [
        make_request(n, "listings INSERT", document)
        for n, document in enumerate(documents)
    ]
    input_dir = make_input(
        tmp_path, listings=[stored_listing(1), stored_listing(2)], app_requests=requests
    )
    changes.upsert_listings(spark, input_dir, store.root)
    merged = store.read("listings")
    assert collect_sorted_rows(merged, "_id", "bedrooms") == [
        (oid(1), None),
        (oid(2), 3),
        (oid(3), 3),
    ]
    assert collect_sorted_rows(store.read("quarantine/listings"), "reasons") == [
        (["_id: required"],)
    ]

    rerun_dir = make_input(
        tmp_path / "again", listings=merged.toArrow().to_pylist(), app_requests=requests
    )
    changes.upsert_listings(spark, rerun_dir, store.root)
    assert collect_sorted_rows(store.read("listings")) == collect_sorted_rows(merged)


def test_ingest_adds_new_listings_to_existing_ones(spark, store, tmp_path):
    requests = [
        make_request(1, "listings INSERT", make_listing(_id=oid(1))),
        make_request(2, "listings INSERT", make_listing()),
    ]
    input_dir = make_input(
        tmp_path, listings=[stored_listing(1)], app_requests=requests
    )
    for _ in range(2):
        ingest.ingest_properties(spark, input_dir, store.root)
        assert store.read("listings").select("_id").dropna().distinct().count() == 2
        assert store.read("listings").count() == 2


def test_ids_are_generated_only_for_documents_without_usable_id(spark, tmp_path):
    payloads = [{"_id": oid(7)}, {"_id": oid(7)}, {"_id": "SEVEN"}, {}, {}, "[]"]
    requests = [
        make_request(n, "inquiries INSERT", payload)
        for n, payload in enumerate(payloads)
    ]
    forward_result, reversed_result = (
        collect_sorted_rows(
            ingest.assign_document_ids(
                spark, make_input(tmp_path / name, app_requests=rows)
            )
        )
        for name, rows in (("forwards", requests), ("backwards", requests[::-1] * 2))
    )
    assert forward_result == reversed_result
    assert [row[2] for row in forward_result] == [oid(7), oid(7), None, None, None]
    assert (
        forward_result[0][3] == oid(7) and len({row[3] for row in forward_result}) == 4
    )


def test_viewing_is_stored_as_appointment(spark, store, tmp_path):
    requests = [make_request(1, "inquiries INSERT", make_inquiry(), sent_at=hours(1))]
    input_dir = make_input(
        tmp_path, listings=[stored_listing(1, agent_id=oid(5))], app_requests=requests
    )
    leads.book_viewings(spark, input_dir, store.root)
    columns = ("_id", "agent_id", "scheduled_at", "created_at")
    ((key, *viewing),) = collect_sorted_rows(store.read("appointments"), *columns)
    assert len(key) == 24 and viewing == [oid(5), hours(72), hours(1)]


def test_lookups_push_down_filters_and_partitioning_preserves_values(
    spark, store, tmp_path
):
    statuses = ["FOR_SALE", "for_sale", "", None]
    rows = [stored_listing(n, status=status) for n, status in enumerate(statuses)]
    input_dir = make_input(tmp_path, listings=rows)

    by_facets = lookups.listings_by_facets(spark, input_dir, store.root)
    assert collect_sorted_rows(by_facets, "_id") == [(oid(0),)]
    assert "PartitionFilters: [isnotnull(status_folder" in get_physical_plan(by_facets)
    assert [
        row[1] for row in collect_sorted_rows(store.read("listings"), "_id", "status")
    ] == statuses

    in_city = lookups.listings_in_city(spark, input_dir, store.root, city="Elmby")
    assert "EqualTo(address.city,Elmby)" in get_physical_plan(in_city)


def test_supplied_id_is_preserved_unless_malformed_or_duplicate(spark, store, tmp_path):
    ids = [oid(77), oid(77), "nonsense", ABSENT]
    inquiries = [make_inquiry(_id=key, message=str(n)) for n, key in enumerate(ids)]
    requests = [
        make_request(n, "inquiries INSERT", inquiry)
        for n, inquiry in enumerate(inquiries)
    ]
    input_dir = make_input(tmp_path, app_requests=requests)
    estate_load(spark, input_dir, store.root)
    stored_ids = [
        key for _, key in collect_sorted_rows(store.read("inquiries"), "message", "_id")
    ]
    assigned_ids = [
        row[-1]
        for row in collect_sorted_rows(ingest.assign_document_ids(spark, input_dir))
    ]
    assert (
        stored_ids[0] == assigned_ids[0] == oid(77)
        and stored_ids[2:] == assigned_ids[2:]
    )
    assert len(set(stored_ids)) == 4


def test_export_includes_unknown_fields_without_duplicating_known_fields(
    spark, store, tmp_path
):
    payload = make_listing(
        _id=oid(1), view={"sea": [1, None]}, **{"address.floor": "top"}
    )
    payload["address"]["floor"] = 3
    input_dir = make_input(
        tmp_path, app_requests=[make_request(1, "listings INSERT", payload)]
    )
    changes.upsert_listings(spark, input_dir, str(tmp_path / "merged"))
    changes.export_listings_json(spark, str(tmp_path / "merged"), store.root)
    ((line,),) = spark.read.text(store.location("exports/listings")).collect()
    unknown_fields = {
        "view": {"sea": [1, None]},
        "address.floor": 3,
        r"address\.floor": "top",
    }
    assert json.loads(line)["_unknown"] == unknown_fields
