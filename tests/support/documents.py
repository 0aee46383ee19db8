"""Factories for test documents with valid defaults. All people and places are fictional."""

from tests.support.inputs import NOON, oid

ABSENT = object()

_CREATED_AT = "2025-08-01T12:00:00Z"


def _apply_overrides(document: dict, changes: dict) -> dict:
    return {
        key: value
        for key, value in {**document, **changes}.items()
        if value is not ABSENT
    }


def user(**changes: object) -> dict:
    """Return a user document with field overrides. Fields set to ``ABSENT`` are removed."""
    defaults = {"full_name": "Ida Quill", "email": "ida@example.test", "role": "AGENT"}
    return _apply_overrides({**defaults, "created_at": _CREATED_AT}, changes)


def point(longitude: object, latitude: object) -> dict:
    """Return a GeoJSON point."""
    return {"type": "Point", "coordinates": [longitude, latitude]}


def make_listing(**changes: object) -> dict:
    """Return a listing document."""
    defaults = {
        "title": "Family house by the park",
        "description": "Roomy house with modern bathroom and garden.",
        "type": "HOUSE",
        "status": "FOR_SALE",
        "bedrooms": 3,
        "price": 250000,
        "amenities": ["Parking"],
        "address": {
            "street": "1 Elm Row",
            "city": "Elmby",
            "state": "North",
            "country": "Utopia",
        },
        "location": point(-0.1667, 5.6167),
        "agent_id": oid(1),
    }
    return _apply_overrides({**defaults, "created_at": _CREATED_AT}, changes)


def stored_listing(number: int, **changes: object) -> dict:
    """Return a row of the listings table."""
    return make_listing(**{"_id": oid(number), "created_at": NOON, **changes})


def make_inquiry(**changes: object) -> dict:
    """Return an inquiry document."""
    defaults = {"property_id": oid(1), "name": "Obi Fern", "email": "obi@example.test"}
    return _apply_overrides(
        {**defaults, "message": "Hello", "status": "NEW", "created_at": _CREATED_AT},
        changes,
    )


def make_appointment(**changes: object) -> dict:
    """Return an appointment document."""
    defaults = {"property_id": oid(1), "agent_id": oid(1), "attendee_name": "Obi Fern"}
    return _apply_overrides(
        {**defaults, "scheduled_at": _CREATED_AT, "created_at": _CREATED_AT}, changes
    )
