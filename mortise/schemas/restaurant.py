"""Restaurant schemas: diners, menu items, reservations, orders and order items."""

from mortise.schemas.documents import Field, FieldType, payload_fields
from mortise.schemas.tables import Attribute, TimeDefault, ForeignKey, OnDelete, Table

# The allowed categories and statuses, in their canonical stored form.
CATEGORIES = ("APPETIZER", "MAIN", "DESSERT", "DRINK")
RESERVATION_STATUSES = ("BOOKED", "SEATED", "CANCELLED", "COMPLETED")
ORDER_STATUSES = ("OPEN", "PAID", "CANCELLED")

# Monetary amounts are stored as cents in unsigned 32-bit columns.
CENTS_BITS = 32
MAX_CENTS = 2**CENTS_BITS - 1

_ID = Attribute("id", "bigint", unsigned_bits=64)
_CUSTOMER_ID = Attribute("customer_id", "bigint", unsigned_bits=64)
_CREATED_AT = Attribute("created_at", "timestamp", default=TimeDefault.NOW)

DINERS = Table(
    "diners",
    (
        _ID,
        Attribute("name", "string", max_length=200),
        Attribute("phone", "string", max_length=20),
        Attribute("email", "string", nullable=True, max_length=255),
        _CREATED_AT,
    ),
    counter_follows=True,
)

MENU_ITEMS = Table(
    "menu_items",
    (
        _ID,
        Attribute("name", "string", max_length=255),
        Attribute("category", "string", one_of=CATEGORIES),
        Attribute("price_cents", "bigint", unsigned_bits=CENTS_BITS),
        Attribute("available", "boolean", default=True),
        _CREATED_AT,
    ),
    counter_follows=True,
)

RESERVATIONS = Table(
    "reservations",
    (
        _ID,
        _CUSTOMER_ID,
        Attribute("reserved_at", "timestamp_ntz"),
        Attribute("party_size", "int"),
        Attribute("status", "string", default="BOOKED", one_of=RESERVATION_STATUSES),
        _CREATED_AT,
    ),
    foreign_keys=(ForeignKey("customer_id", DINERS, OnDelete.RESTRICT),),
    feed=True,
    counter_follows=True,
)

FOOD_ORDERS = Table(
    "food_orders",
    (
        _ID,
        _CUSTOMER_ID,
        Attribute("table_number", "int", nullable=True),
        Attribute("status", "string", default="OPEN", one_of=ORDER_STATUSES),
        Attribute("subtotal_cents", "bigint", default=0, unsigned_bits=CENTS_BITS),
        _CREATED_AT,
    ),
    foreign_keys=(ForeignKey("customer_id", DINERS, OnDelete.RESTRICT),),
    counter_follows=True,
)

ORDER_ITEMS = Table(
    "order_items",
    (
        _ID,
        Attribute("order_id", "bigint", unsigned_bits=64),
        Attribute("menu_item_id", "bigint", unsigned_bits=64),
        Attribute("qty", "int"),
        Attribute("unit_price_cents", "bigint", unsigned_bits=CENTS_BITS),
        Attribute("sent_at", "timestamp", default=TimeDefault.NOW),
    ),
    unique=(("order_id", "menu_item_id"),),
    foreign_keys=(
        ForeignKey("order_id", FOOD_ORDERS, OnDelete.CASCADE),
        ForeignKey("menu_item_id", MENU_ITEMS, OnDelete.RESTRICT),
    ),
    feed=True,
    counter_follows=True,
)

RESTAURANT_TABLES = (DINERS, MENU_ITEMS, RESERVATIONS, FOOD_ORDERS, ORDER_ITEMS)

# Request payload schemas for the restaurant applications.
NEW_DINER = payload_fields(DINERS, "name", "phone", "email", "created_at")
NEW_RESERVATION = payload_fields(
    RESERVATIONS, "customer_id", "reserved_at", "party_size", "status"
)
_NEW_LINE = payload_fields(ORDER_ITEMS, "menu_item_id", "qty", "unit_price_cents")
NEW_ORDER = (
    *payload_fields(FOOD_ORDERS, "customer_id", "table_number"),
    Field(
        "items",
        FieldType.ARRAY,
        optional=True,
        item=Field("item", FieldType.OBJECT, fields=_NEW_LINE),
    ),
)
ORDER_EDIT = payload_fields(FOOD_ORDERS, "status", "table_number", partial=True)
LINE_EDIT = payload_fields(ORDER_ITEMS, "qty")
