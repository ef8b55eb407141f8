"""Declared shape of the marketplace tables.

One specification per table drives typed reads, default filling and every
integrity check: column types, required columns, unique columns, value domains,
length limits and foreign keys.  The first column of every table is its key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
TINYINT = T.ByteType()
BOOL = T.BooleanType()
TEXT = T.StringType()
TS = T.TimestampType()
DATE = T.DateType()


def money(precision: int) -> T.DecimalType:
    return T.DecimalType(precision, 2)


# Value domains, stored as text.
ROLES = ("customer", "seller", "admin")
ORDER_STATES = ("placed", "confirmed", "packed", "shipped", "delivered", "cancelled", "returned")
PAYMENT_METHODS = ("card", "netbanking", "upi", "cod")
PAYMENT_STATES = ("pending", "success", "failed", "refunded")
DISCOUNT_KINDS = ("percent", "flat")
RESTOCK_STATES = ("cancelled", "returned")

# Long text columns hold at most this many UTF-8 bytes.
TEXT_BYTES = 65535


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_chars: dict[str, int] = field(default_factory=dict)
    max_bytes: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    time_defaults: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


TABLES: dict[str, TableSpec] = {
    "users": TableSpec(
        "users",
        (
            ("user_id", BIGINT), ("user_type", TEXT), ("username", TEXT), ("email", TEXT),
            ("password_hash", TEXT), ("phone", TEXT), ("address", TEXT), ("city", TEXT),
            ("state", TEXT), ("country", TEXT), ("postal_code", TEXT), ("created_at", TS),
            ("updated_at", TS),
        ),
        required=("user_type", "username", "email", "password_hash"),
        unique=("username", "email"),
        enums={"user_type": ROLES},
        max_chars={
            "username": 50, "email": 150, "password_hash": 255, "phone": 20, "city": 100,
            "state": 100, "country": 100, "postal_code": 20,
        },
        max_bytes=("address",),
        defaults={"user_type": "customer", "country": "India"},
        time_defaults=("created_at", "updated_at"),
    ),
    "categories": TableSpec(
        "categories",
        (("category_id", BIGINT), ("name", TEXT), ("parent_id", BIGINT), ("description", TEXT),
         ("created_at", TS)),
        required=("name",),
        max_chars={"name": 100},
        max_bytes=("description",),
        time_defaults=("created_at",),
    ),
    "coupons": TableSpec(
        "coupons",
        (
            ("coupon_id", BIGINT), ("code", TEXT), ("description", TEXT), ("discount_type", TEXT),
            ("discount_value", money(10)), ("valid_from", DATE), ("valid_to", DATE),
            ("min_order_amount", money(10)), ("max_discount_amount", money(10)),
            ("usage_limit", INT), ("created_at", TS),
        ),
        required=("code", "discount_type", "discount_value"),
        unique=("code",),
        enums={"discount_type": DISCOUNT_KINDS},
        max_chars={"code": 50, "description": 255},
        defaults={"min_order_amount": 0, "usage_limit": 1},
        time_defaults=("created_at",),
    ),
    "products": TableSpec(
        "products",
        (
            ("product_id", BIGINT), ("seller_id", BIGINT), ("category_id", BIGINT), ("name", TEXT),
            ("description", TEXT), ("price", money(10)), ("discount_percent", TINYINT),
            ("sku", TEXT), ("stock_qty", INT), ("is_active", BOOL), ("created_at", TS),
            ("updated_at", TS),
        ),
        required=("seller_id", "name", "price"),
        unique=("sku",),
        max_chars={"name": 200, "sku": 100},
        max_bytes=("description",),
        defaults={"discount_percent": 0, "stock_qty": 0, "is_active": True},
        time_defaults=("created_at", "updated_at"),
    ),
    "order_headers": TableSpec(
        "order_headers",
        (
            ("order_id", BIGINT), ("customer_id", BIGINT), ("order_status", TEXT),
            ("total_amount", money(12)), ("shipping_address", TEXT), ("placed_at", TS),
            ("updated_at", TS), ("payment_method", TEXT), ("shipping_charge", money(8)),
        ),
        required=("customer_id", "order_status", "total_amount"),
        enums={"order_status": ORDER_STATES, "payment_method": PAYMENT_METHODS},
        max_bytes=("shipping_address",),
        defaults={"order_status": "placed", "payment_method": "cod", "shipping_charge": 0},
        time_defaults=("placed_at", "updated_at"),
    ),
    "order_items": TableSpec(
        "order_items",
        (
            ("order_item_id", BIGINT), ("order_id", BIGINT), ("product_id", BIGINT),
            ("seller_id", BIGINT), ("unit_price", money(10)), ("quantity", INT),
            ("item_total", money(12)),
        ),
        required=("order_id", "product_id", "seller_id", "unit_price", "quantity", "item_total"),
    ),
    "reviews": TableSpec(
        "reviews",
        (
            ("review_id", BIGINT), ("product_id", BIGINT), ("customer_id", BIGINT),
            ("rating", TINYINT), ("title", TEXT), ("comment", TEXT), ("created_at", TS),
        ),
        required=("product_id", "customer_id", "rating"),
        max_chars={"title": 200},
        max_bytes=("comment",),
        time_defaults=("created_at",),
    ),
    "carts": TableSpec(
        "carts",
        (("cart_id", BIGINT), ("customer_id", BIGINT), ("created_at", TS), ("updated_at", TS)),
        required=("customer_id",),
        unique=("customer_id",),
        time_defaults=("created_at", "updated_at"),
    ),
    "cart_items": TableSpec(
        "cart_items",
        (("cart_item_id", BIGINT), ("cart_id", BIGINT), ("product_id", BIGINT), ("quantity", INT),
         ("added_at", TS)),
        required=("cart_id", "product_id", "quantity"),
        defaults={"quantity": 1},
        time_defaults=("added_at",),
    ),
    "inventory_transactions": TableSpec(
        "inventory_transactions",
        (("inv_txn_id", BIGINT), ("product_id", BIGINT), ("change_qty", INT), ("reason", TEXT),
         ("created_at", TS)),
        required=("product_id", "change_qty"),
        max_chars={"reason": 100},
        time_defaults=("created_at",),
    ),
    "checkout_requests": TableSpec(
        "checkout_requests",
        (("request_id", BIGINT), ("customer_id", BIGINT), ("address", TEXT),
         ("payment_method", TEXT), ("coupon_code", TEXT), ("requested_at", TS)),
    ),
    "order_changes": TableSpec(
        "order_changes",
        (("seq", BIGINT), ("changed_at", TS), ("op", TEXT), ("order_id", BIGINT),
         ("new_status", TEXT), ("order_item_id", BIGINT), ("product_id", BIGINT),
         ("quantity", INT)),
    ),
    "product_images": TableSpec(
        "product_images",
        (("image_id", BIGINT), ("product_id", BIGINT), ("url", TEXT), ("alt_text", TEXT),
         ("is_primary", BOOL), ("added_at", TS)),
        required=("product_id", "url"),
        max_chars={"url": 500, "alt_text": 255},
        defaults={"is_primary": False},
        time_defaults=("added_at",),
    ),
    "payments": TableSpec(
        "payments",
        (("payment_id", BIGINT), ("order_id", BIGINT), ("amount", money(12)), ("payment_status", TEXT),
         ("payment_date", TS), ("transaction_reference", TEXT), ("payment_method", TEXT)),
        required=("order_id", "amount"),
        enums={"payment_status": PAYMENT_STATES, "payment_method": PAYMENT_METHODS},
        max_chars={"transaction_reference": 255},
        defaults={"payment_status": "pending", "payment_method": "cod"},
        time_defaults=("payment_date",),
    ),
    "addresses": TableSpec(
        "addresses",
        (("address_id", BIGINT), ("user_id", BIGINT), ("label", TEXT), ("address", TEXT), ("city", TEXT),
         ("state", TEXT), ("country", TEXT), ("postal_code", TEXT), ("phone", TEXT), ("created_at", TS)),
        required=("user_id",),
        max_chars={"label": 50, "city": 100, "state": 100, "country": 100, "postal_code": 20, "phone": 20},
        max_bytes=("address",),
        time_defaults=("created_at",),
    ),
}

# Relationships: (child table, child column, parent table).  The parent column is
# the parent's key.  Delete rules follow the marketplace schema.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("categories", "parent_id", "categories"),
    ("products", "category_id", "categories"),
    ("products", "seller_id", "users"),
    ("order_headers", "customer_id", "users"),
    ("order_items", "seller_id", "users"),
    ("reviews", "customer_id", "users"),
    ("carts", "customer_id", "users"),
    ("order_items", "order_id", "order_headers"),
    ("order_items", "product_id", "products"),
    ("reviews", "product_id", "products"),
    ("cart_items", "product_id", "products"),
    ("inventory_transactions", "product_id", "products"),
    ("cart_items", "cart_id", "carts"),
    ("product_images", "product_id", "products"),
    ("payments", "order_id", "order_headers"),
    ("addresses", "user_id", "users"),
)

# Edges along which deleting a parent deletes the child rows.
CASCADE_EDGES: tuple[tuple[str, str, str], ...] = (
    ("products", "seller_id", "users"),
    ("order_headers", "customer_id", "users"),
    ("reviews", "customer_id", "users"),
    ("carts", "customer_id", "users"),
    ("reviews", "product_id", "products"),
    ("order_items", "order_id", "order_headers"),
    ("cart_items", "cart_id", "carts"),
    ("product_images", "product_id", "products"),
    ("payments", "order_id", "order_headers"),
    ("addresses", "user_id", "users"),
)

# Edges that refuse the delete of a parent that is still referenced.
RESTRICT_EDGES: tuple[tuple[str, str, str], ...] = (
    ("order_items", "product_id", "products"),
    ("cart_items", "product_id", "products"),
    ("inventory_transactions", "product_id", "products"),
    ("order_items", "seller_id", "users"),
)

# Parents before children: the order in which a full rebuild writes tables.
LOAD_ORDER: tuple[str, ...] = (
    "users", "categories", "coupons", "products", "order_headers", "order_items", "reviews",
    "carts", "cart_items", "inventory_transactions", "checkout_requests", "order_changes",
)

# Tables that a dataset may lack. No table refers to them, so they come last.
OPTIONAL_TABLES: tuple[str, ...] = ("product_images", "payments", "addresses")
