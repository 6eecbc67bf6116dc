"""Declared schemas of the shop's tables.

Jobs read with these instead of inferring, so a mistyped field becomes null
rather than changing the column type, and no eager inference job runs. They
are Spark DDL strings, which every reader accepts; ``struct`` parses one into
a ``StructType`` once a session exists.
"""

from pyspark.sql.types import StructType

PURCHASES = (
    "id string, client_id string, timestamp timestamp, product_id string, "
    "quantity int, total double, received_at timestamp"
)

RESTOCKS = (
    "id string, product_id string, quantity int, timestamp timestamp, "
    "total double, received_at timestamp"
)

SHOPPERS = (
    "id string, country string, gender string, name string, registration_date timestamp"
)

PROFILES = (
    "firstName string, lastName string, isAlive boolean, age int, "
    "address struct<streetAddress:string, city:string, state:string, postalCode:bigint>, "
    "phoneNumbers array<struct<type:string, number:string>>, "
    "image struct<data:string>"
)

ORDER_ITEMS = (
    "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
    "order_item_quantity int, order_item_subtotal double, order_item_product_price double"
)

PRODUCTS = (
    "product_id bigint, product_category_id int, product_name string, product_price double"
)

MATRIX_LINES = (
    "matrix string, value string")

BY_NAME = {
    "purchases": PURCHASES,
    "restocks": RESTOCKS,
    "shoppers": SHOPPERS,
    "profiles": PROFILES,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "matrix_lines": MATRIX_LINES,
}


def struct(schema: "str | StructType") -> StructType:
    """The schema as a ``StructType``; DDL text is parsed by the active session."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
