"""Column names, types and constraints for the order table and related datasets."""

from collections.abc import Mapping

ORDER_TYPES = {
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "region": "string",
    "state": "string",
    "city": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "discount": "decimal(4,2)",
    "revenue": "decimal(12,2)",
    "cost": "decimal(12,2)",
    "profit": "decimal(12,2)",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
}
ORDER_COLUMNS = tuple(ORDER_TYPES)
DATE_COLUMNS = ("order_date", "ship_date")
AMOUNT_COLUMNS = ("unit_price", "discount", "revenue", "cost", "profit")
NUMBER_COLUMNS = ("quantity", *AMOUNT_COLUMNS)
TEXT_COLUMNS = tuple(
    name for name, data_type in ORDER_TYPES.items() if data_type == "string"
)

# Maximum length of each string column, in code points.
MAX_LENGTHS = {
    "order_id": 20,
    "region": 50,
    "state": 50,
    "city": 100,
    "category": 50,
    "sub_category": 50,
    "product_name": 255,
    "customer_id": 20,
    "customer_name": 100,
    "segment": 30,
}

# Non-nullable columns, in the order in which missing values are reported.
REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "region",
    "category",
    "product_name",
    "quantity",
    "unit_price",
    "discount",
    "revenue",
    "profit",
)

# Upserting an existing order updates these columns; the immutable columns keep their original values.
CORRECTABLE_COLUMNS = ("revenue", "profit", "ship_date")
IMMUTABLE_COLUMNS = tuple(
    name for name in ORDER_COLUMNS if name not in ("order_id", *CORRECTABLE_COLUMNS)
)

# Each of these columns is unique on its own in the order table.
UNIQUE_KEYS = ("id", "order_id")

# Order columns needed by the product dimension. The maximum of these tuples is a product's latest order.
PRODUCT_SOURCE_COLUMNS = (
    "order_date",
    "order_id",
    "category",
    "sub_category",
    "cost",
    "quantity",
)

# Order columns needed to build the summary tables and the product dimension.
DERIVED_TABLE_SOURCE_COLUMNS = (
    *PRODUCT_SOURCE_COLUMNS,
    "product_name",
    "region",
    "customer_id",
    "discount",
    "revenue",
    "profit",
)

# A record is identified by its source file and row number; the header is row 1.
RECORD_KEY = ("source_file", "row_num")

FEED_TYPES = {
    "source_file": "string",
    "row_num": "bigint",
    "received_at": "timestamp",
    "absent_columns": "array<string>",
    **dict.fromkeys(ORDER_COLUMNS, "string"),
}
STAGED_TYPES = {"source_file": "string", "staged_at": "timestamp", **ORDER_TYPES}
STORED_TYPES = {"id": "bigint", **ORDER_TYPES, "created_at": "timestamp"}
RESTORED_TYPES = {"row_no": "bigint", **STORED_TYPES}
PHONE_ORDER_TYPES = {
    name: STORED_TYPES[name]
    for name in (
        "id",
        "order_id",
        "order_date",
        "category",
        "product_name",
        "quantity",
        "revenue",
        "profit",
    )
}
PRODUCT_TYPES = {
    "id": "bigint",
    "product_name": "string",
    "category": "string",
    "sub_category": "string",
    "base_cost": "decimal(10,2)",
    "created_at": "timestamp",
}
REGION_TYPES = {
    "id": "bigint",
    "region_name": "string",
    "country": "string",
    "timezone": "string",
}
AUDIT_TYPES = {
    "id": "bigint",
    "run_at": "timestamp",
    "source_file": "string",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
    "status": "string",
    "error_msg": "string",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
