"""Tests for JSON validation. The invalid payloads are synthetic test data."""

import json
import re
from itertools import product

from pyspark.sql.functions import col

from mortise.operators.documents import (
    field_types,
    parse_documents,
    parse_valid_documents,
)
from mortise.schemas.estate import INQUIRY_DOCUMENTS, LISTING_DOCUMENTS, USER_DOCUMENTS
from mortise.schemas.restaurant import NEW_ORDER, NEW_RESERVATION, ORDER_EDIT
from tests.support.documents import ABSENT, make_inquiry, make_listing, point, user
from tests.support.frames import get_physical_plan, collect_sorted_rows


def make_payload_df(spark, documents):
    payloads = (json.dumps(doc) if isinstance(doc, dict) else doc for doc in documents)
    return spark.createDataFrame(list(enumerate(payloads)), "n int, payload string")


def assert_violations(spark, fields, cases) -> None:
    parsed_df = parse_documents(
        make_payload_df(spark, [document for document, _ in cases]), fields
    )
    actual = [
        (document, " ".join(violations).replace(": ", ":"))
        for (document, _), (_, violations) in zip(
            cases, collect_sorted_rows(parsed_df, "n", "violations")
        )
    ]
    assert actual == cases


def test_payload_must_be_single_object_without_duplicate_keys(spark):
    malformed = [
        *(
            None,
            "",
            "null",
            "7",
            '"text"',
            "[{}]",
            '{"a":',
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 1,}',
        ),
        *("{} x", "{}{}", "{}]", "{},{}", "{},1]", "{}}"),
        *('{"a": 1, "a": 1}', '{"a": [{"b": 1, "\\u0062": 2}]}'),
    ]
    valid = ["{}", ' \t{"a": 1, "A": 2, "": {"a": 3}}\r\n']
    cases = [(text, "$:malformed") for text in malformed] + [
        (text, "") for text in valid
    ]
    assert_violations(spark, ORDER_EDIT, cases)


def test_distinguishes_missing_null_and_wrong_type(spark):
    cases = [
        (user(nickname=5), ""),
        (user(phone=None), "phone:type"),
        (user(phone=5), "phone:type"),
        (user(full_name=ABSENT), "full_name:required"),
        (user(full_name=""), "full_name:min_length"),
        (user(full_name=" "), ""),
        (user(role="agent"), "role:enum"),
        (user(role=None), "role:enum"),
        (user(role=ABSENT, Role="AGENT"), "role:required"),
        (user(email="a b@@c.d"), ""),
        (user(email="a@b"), "email:pattern"),
        (user(email="x\na@b.c"), "email:pattern"),
        (user(_id="A" * 24), "_id:type"),
        (user(_id="a" * 24 + "\n"), "_id:type"),
    ]
    assert_violations(spark, USER_DOCUMENTS.fields, cases)


def test_email_rule_matches_reference_regex_without_catastrophic_backtracking(spark):
    emails = [
        "".join(chars)
        for length in range(7)
        for chars in product("a@.\n", repeat=length)
    ]
    expected = [
        (email,) for email in sorted(emails) if re.search(r"^.+@.+\..+$", email)
    ]
    redos_inputs = ["@." * 200_000 + "\nx", "@" * 400_000]
    documents = make_payload_df(
        spark, [user(email=email) for email in emails + redos_inputs]
    )
    assert (
        collect_sorted_rows(
            parse_valid_documents(documents, USER_DOCUMENTS.fields), "email"
        )
        == expected
    )


def test_timestamps_must_have_valid_format_and_value(spark):
    valid = ["2024-02-29T23:59:59Z", "2025-03-09T02:30:00.123Z"]
    invalid = [
        "2025-02-29T08:00:00Z",
        "2025-05-01T24:00:00Z",
        "2025-05-01T08:00:00.1Z",
        1746086400,
    ]
    invalid += [
        "2025-05-01T08:00:00",
        "2025-05-01",
        "0000-01-01T00:00:00Z",
        " 2025-05-01T08:00:00Z",
    ]
    cases = [
        (make_inquiry(created_at=timestamp, phone=None), "") for timestamp in valid
    ]
    cases += [
        (make_inquiry(created_at=timestamp), "created_at:type") for timestamp in invalid
    ]
    assert_violations(spark, INQUIRY_DOCUMENTS.fields, cases)


def test_reports_all_violations_in_nested_document(spark):
    cases = [
        (make_listing(price=0, bedrooms=None, amenities=[], images=None), ""),
        (make_listing(price=1e20, location=point(-180.0, 90.0)), ""),
        (make_listing(bedrooms="3", price=-0.5), "bedrooms:type price:minimum"),
        (make_listing(bedrooms=2.0), "bedrooms:type"),
        (make_listing(bedrooms=-2.5), "bedrooms:type bedrooms:minimum"),
        (make_listing(bedrooms=2**31, price=2**63), "bedrooms:type price:type"),
        (make_listing(price="-1"), "price:type"),
        (make_listing(price=True), "price:type"),
        (
            make_listing(amenities=["x", None], images="[]"),
            "amenities:items images:type",
        ),
        (make_listing(address="1 Elm Row"), "address:type"),
        (
            make_listing(address={"street": "s", "state": None, "country": "c"}),
            "address.city:required address.state:type",
        ),
        (
            make_listing(location=point(0, 91.5)),
            "location.coordinates:items location.coordinates:range",
        ),
        (make_listing(location=point(181.0, "5")), "location.coordinates:items"),
        (
            make_listing(location={"type": "point", "coordinates": [1.0, 99.0, 3.0]}),
            "location.type:enum location.coordinates:size",
        ),
    ]
    assert_violations(spark, LISTING_DOCUMENTS.fields, cases)


def test_validates_objects_inside_arrays(spark):
    item = {"menu_item_id": 1, "qty": 1, "unit_price_cents": 2**40}
    cases = [
        ({"customer_id": 1, "items": [{**item, "note": "hot"}]}, ""),
        ({"customer_id": 1, "items": None}, "items:type"),
        ({"customer_id": 1, "items": [item, 7]}, "items:items"),
        ({"customer_id": 1, "items": [{**item, "qty": "1"}]}, "items:items"),
    ]
    assert_violations(spark, NEW_ORDER, cases)


def test_numeric_type_is_inferred_from_literal_regardless_of_magnitude(spark):
    literals_by_type = {
        "integer": ["0", "-0", "9" * 19, "9" * 38, "9" * 50],
        "double": [
            "2.0",
            "2e0",
            "1E400",
            "9" * 19 + ".0",
            "9" * 50 + ".5",
            "0." + "9" * 50,
        ],
        "null": ["null"],
        "boolean": ["true"],
        "string": ['"2"'],
        "array": ["[]"],
        "object": ["{}"],
    }
    cases = [
        (json_type, f'{{"a.b": {text}}}')
        for json_type, texts in literals_by_type.items()
        for text in texts
    ]
    types_df = field_types(make_payload_df(spark, [payload for _, payload in cases]))
    assert collect_sorted_rows(types_df) == [
        (n, "a.b", json_type) for n, (json_type, _) in enumerate(cases)
    ]

    numbers = [
        (text, json_type)
        for json_type in ("integer", "double")
        for text in literals_by_type[json_type]
    ]
    object_body = ", ".join(f'"{text}":{text}' for text, _ in numbers)
    types_df = field_types(make_payload_df(spark, [f"{{{object_body}}}"]))
    assert collect_sorted_rows(types_df, "field", "json_type") == sorted(numbers)


def test_large_numbers_inside_strings_are_preserved(spark):
    message = f'say \\" {"1" * 25}.5, "{"2" * 45}" \\'
    documents = parse_valid_documents(
        make_payload_df(spark, [make_inquiry(message=message)]),
        INQUIRY_DOCUMENTS.fields,
    )
    assert collect_sorted_rows(documents, "message") == [(message,)]


def test_payload_is_parsed_once_with_downstream_filter(spark):
    documents = parse_valid_documents(make_payload_df(spark, ["{}"]), NEW_RESERVATION)
    assert (
        get_physical_plan(documents.filter(col("party_size") > 1)).count("parseJson")
        == 1
    )
