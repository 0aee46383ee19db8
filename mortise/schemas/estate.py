"""Estate agency schemas: users, listings, inquiries and viewing appointments."""

from dataclasses import replace

from mortise.schemas.documents import Collection, Field, FieldType
from mortise.schemas.tables import Attribute, Table

# The allowed roles, types and statuses.
ROLES = ("AGENT", "CLIENT", "ADMIN")
LISTING_TYPES = ("HOUSE", "APARTMENT", "LAND", "COMMERCIAL")
LISTING_STATUSES = ("FOR_SALE", "SOLD", "FOR_RENT", "RENTED")
INQUIRY_STATUSES = ("NEW", "CONTACTED", "CLOSED")

# Permissive email pattern, equivalent to ^.+@.+\..+$
# Atomic groups prevent catastrophic backtracking on long, malicious input from stalling a task.
EMAIL_PATTERN = r"^(?>.+?@)(?>.+?\.).+$"

SEARCHED_FIELDS = ("title", "description")

# Stores a document's undeclared fields as a serialized JSON object. Nested fields are keyed by
# their dotted path, e.g. "address.floor".
UNKNOWN_FIELDS_COLUMN = "_unknown"

_OPTIONAL_ID = Field("_id", FieldType.OBJECT_ID, optional=True)
_CREATED_AT = Field("created_at", FieldType.INSTANT)


def _optional_field(
    name: str, field_type: FieldType = FieldType.STRING, **constraints
) -> Field:
    return Field(name, field_type, optional=True, nullable=True, **constraints)


def _lon_lat_field(name: str, element_type: FieldType) -> Field:
    return Field(
        name, FieldType.ARRAY, item=Field("degrees", element_type), size=2, lon_lat=True
    )


USER_DOCUMENTS = Collection(
    "users",
    (
        _OPTIONAL_ID,
        Field("full_name", min_length=1),
        Field("email", pattern=EMAIL_PATTERN),
        Field("phone", optional=True),
        Field("role", one_of=ROLES),
        _CREATED_AT,
    ),
    unique=(("_id",), ("email",)),
)

LISTING_DOCUMENTS = Collection(
    "listings",
    (
        _OPTIONAL_ID,
        Field("title"),
        Field("description", optional=True),
        Field("type", one_of=LISTING_TYPES),
        Field("status", one_of=LISTING_STATUSES),
        _optional_field("bedrooms", FieldType.INT, minimum=0),
        _optional_field("bathrooms", FieldType.INT, minimum=0),
        _optional_field("area_sqft", FieldType.INT, minimum=0),
        Field("price", FieldType.LONG_OR_DOUBLE, minimum=0),
        _optional_field("amenities", FieldType.ARRAY, item=Field("amenity")),
        _optional_field("images", FieldType.ARRAY, item=Field("image")),
        Field(
            "address",
            FieldType.OBJECT,
            fields=(
                Field("street"),
                Field("city"),
                Field("state"),
                _optional_field("postal_code"),
                Field("country"),
            ),
        ),
        Field(
            "location",
            FieldType.OBJECT,
            fields=(
                Field("type", one_of=("Point",)),
                _lon_lat_field("coordinates", FieldType.DOUBLE),
            ),
        ),
        Field("agent_id", FieldType.OBJECT_ID),
        _CREATED_AT,
        _optional_field("updated_at", FieldType.INSTANT),
    ),
    unique=(("_id",),),
)

INQUIRY_DOCUMENTS = Collection(
    "inquiries",
    (
        Field("property_id", FieldType.OBJECT_ID),
        Field("name"),
        Field("email", pattern=EMAIL_PATTERN),
        _optional_field("phone"),
        Field("message"),
        Field("status", one_of=INQUIRY_STATUSES),
        _CREATED_AT,
    ),
)

APPOINTMENT_DOCUMENTS = Collection(
    "appointments",
    (
        Field("property_id", FieldType.OBJECT_ID),
        Field("agent_id", FieldType.OBJECT_ID),
        Field("scheduled_at", FieldType.INSTANT),
        Field("attendee_name"),
        _optional_field("attendee_phone"),
        _optional_field("attendee_email"),
        _CREATED_AT,
    ),
)

COLLECTIONS = (
    USER_DOCUMENTS,
    LISTING_DOCUMENTS,
    INQUIRY_DOCUMENTS,
    APPOINTMENT_DOCUMENTS,
)
COLLECTION_NAMES = [collection.name for collection in COLLECTIONS]

# Typed, nested schema for stored listings. Validation rules are defined in LISTING_DOCUMENTS.
LISTINGS = Table(
    "listings",
    (
        Attribute("_id", "string"),
        Attribute("title", "string"),
        Attribute("description", "string", nullable=True),
        Attribute("type", "string"),
        Attribute("status", "string"),
        Attribute("bedrooms", "int", nullable=True),
        Attribute("bathrooms", "int", nullable=True),
        Attribute("area_sqft", "int", nullable=True),
        Attribute("price", "double"),
        Attribute("amenities", "array<string>", nullable=True),
        Attribute("images", "array<string>", nullable=True),
        Attribute(
            "address",
            "struct<street:string,city:string,state:string,postal_code:string,country:string>",
        ),
        Attribute("location", "struct<type:string,coordinates:array<double>>"),
        Attribute("agent_id", "string"),
        Attribute("created_at", "timestamp"),
        Attribute("updated_at", "timestamp", nullable=True),
        Attribute(UNKNOWN_FIELDS_COLUMN, "string", nullable=True),
    ),
)

# Edit and search payload schemas for the agency website.
EDITABLE_FIELDS = ("title", "description", "status", "price")
LISTING_EDIT = (
    Field("_id"),
    *(
        replace(LISTING_DOCUMENTS.field(name), optional=True)
        for name in EDITABLE_FIELDS
    ),
)
TEXT_SEARCH = (Field("search"),)
RADIUS_SEARCH = (
    _lon_lat_field("near", FieldType.NUMBER),
    _optional_field("max_m", FieldType.NUMBER, minimum=0),
)

# Listings from partner agencies: text only, in any language.
PARTNER_LISTINGS = Table(
    "partner_listings",
    (
        Attribute("id", "bigint"),
        Attribute("title", "string"),
        Attribute("description", "string", nullable=True),
    ),
)
