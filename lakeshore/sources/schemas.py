"""Column layouts of the retail feeds the jobs read and write."""

from __future__ import annotations

# Order lines as delivered in the monthly sales landing files, in file order.
SALES_COLUMNS = [
    "order_id", "customer_id", "transaction_id", "product_id", "store_id",
    "quantity", "discount_amount", "total_amount", "order_date",
]
SALES_SCHEMA = (
    "order_id BIGINT, customer_id BIGINT, transaction_id BIGINT, "
    "product_id BIGINT, store_id INT, quantity INT, discount_amount DOUBLE, "
    "total_amount DOUBLE, order_date STRING"
)

# Lineage columns stamped by the batch loader, and by the streaming loader.
BATCH_LINEAGE = ["ingestion_date", "file_name", "last_modified_ts", "file_path"]
STREAM_LINEAGE = ["_rescued_data", "current_date", "file_name"]

# Customer change events: key, twelve attributes, then control columns.
CUSTOMER_ATTRIBUTES = [
    "first_name", "last_name", "email_address", "phone_number", "address",
    "city", "state", "country", "continent", "postal_zip_code", "gender",
    "segment",
]
CUSTOMER_FEED_SCHEMA = (
    "customer_id BIGINT, first_name STRING, last_name STRING, "
    "email_address STRING, phone_number STRING, address STRING, city STRING, "
    "state STRING, country STRING, continent STRING, postal_zip_code STRING, "
    "gender STRING, segment STRING, operation STRING, sequenceNum BIGINT"
)

# Product change events.
PRODUCT_ATTRIBUTES = ["sku", "product_name", "product_category", "brand", "unit_cost"]
PRODUCT_FEED_SCHEMA = (
    "product_id BIGINT, sku STRING, product_name STRING, "
    "product_category STRING, brand STRING, unit_cost DOUBLE, "
    "operation STRING, seqNum BIGINT"
)


def ddl_types(ddl: str) -> dict[str, str]:
    """``"a INT, b STRING"`` -> ``{"a": "INT", "b": "STRING"}``."""
    out: dict[str, str] = {}
    depth = 0
    part = ""
    for ch in ddl + ",":
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            name, _, typ = part.strip().partition(" ")
            out[name.strip("`")] = typ.strip()
            part = ""
        else:
            part += ch
    return out
