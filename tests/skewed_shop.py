"""Generate skewed shop tables where one synthetic hot key (user, session, product or order) has a third of the rows.

For a load test: ``python -m tests.skewed_shop SOURCE_DIR TARGET_DIR COPIES``.
"""

import sys

import duckdb

# Prevents numeric ID collisions between copies.
COPY_OFFSET = 10**12


def copy_id_sql(column: str) -> str:
    """Return SQL that suffixes an ID column with the copy number."""
    return f"{column} || '-' || copy"


def skewed_key_sql(
    column: str, hash_column: str, salt: int, fallback_sql: str | None = None
) -> str:
    """Return SQL that assigns a hot key to about a third of the rows, selected by hashing ``hash_column``.

    Other rows get ``fallback_sql``, which defaults to the per-copy ID.
    """
    return f"if(hash({hash_column} || '/' || copy || '/{salt}') % 3 = 0, 'hot-{salt}', {fallback_sql or copy_id_sql(column)})"


def order_row(row_image: str) -> str:
    user_id_sql = skewed_key_sql(f"{row_image}.user_id", "order_id", 1)
    return f"if({row_image} IS NULL, NULL, struct_update({row_image}, user_id := {user_id_sql}, created_at := {row_image}.created_at + copy))"


PAYLOAD_SQL = r"""regexp_replace(payload, '"((ev|ses|CU|ord)-\w+)"', '"\1-' || copy || '"', 'g')"""


def skewed_payload_sql(field: str, salt: int) -> str:
    hot_key_sql = rf"""regexp_replace({PAYLOAD_SQL}, '"{field}":"[^"]*"', '"{field}":"hot-{salt}"')"""
    return f"if(hash(log_offset + copy) % 3 = 0, {hot_key_sql}, {PAYLOAD_SQL})"


COLUMN_OVERRIDES = {
    "raw_web_events": {
        "event_id": copy_id_sql("event_id"),
        "user_id": skewed_key_sql("user_id", "session_id", 1),
        "session_id": skewed_key_sql("session_id", "session_id", 1),
        "product_id": skewed_key_sql("product_id", "event_id", 2, "product_id"),
        "timestamp_ms": "timestamp_ms + copy",
    },
    "web_event_log": {
        "log_offset": f"log_offset + copy * {COPY_OFFSET}",
        "payload": skewed_payload_sql("session_id", 1),
    },
    "raw_orders": {
        "order_id": skewed_key_sql("order_id", "order_id", 3),
        "user_id": skewed_key_sql("user_id", "order_id", 1),
    },
    "order_log": {
        "log_offset": f"log_offset + copy * {COPY_OFFSET}",
        "msg_key": skewed_key_sql("msg_key", "log_offset", 3),
        "payload": skewed_payload_sql("order_id", 3),
    },
    "order_changes": {
        "lsn": "(lsn * 1000 + copy) * 10000 + (hash(order_id) % 10000)::BIGINT",
        "order_id": f"if(op = 'r', {copy_id_sql('order_id')}, {skewed_key_sql('order_id', 'order_id', 3)})",
        "row_after": order_row("row_after"),
    },
    "order_item_changes": {
        "lsn": "lsn * 1000 + copy",
        "item_id": f"if(op <> 'r' AND hash(item_id + copy) % 3 = 0, 0, item_id + copy * {COPY_OFFSET})",
        "row_after": f"struct_update(row_after, order_id := {skewed_key_sql('row_after.order_id', 'item_id', 3)})",
    },
    "order_events": {
        "event_id": copy_id_sql("event_id"),
        "customer_id": skewed_key_sql("customer_id", "event_id", 1),
    },
    "raw_payments": {
        "payment_id": copy_id_sql("payment_id"),
        "order_id": skewed_key_sql("order_id", "payment_id", 4),
    },
    "raw_refunds": {
        "refund_id": copy_id_sql("refund_id"),
        "payment_id": skewed_key_sql("payment_id", "refund_id", 5),
    },
    "crm_records": {"record_id": skewed_key_sql("record_id", "record_id", 6)},
    "rec_requests": {
        "request_id": f"request_id + copy * {COPY_OFFSET}",
        "user_id": skewed_key_sql("user_id", "request_id", 1),
        "session_id": skewed_key_sql("session_id", "request_id", 1),
    },
}


def write_skewed_shop(source_dir: str, target_dir: str, num_copies: int = 1) -> str:
    options = "(FORMAT parquet, ROW_GROUP_SIZE 65536)"
    duckdb.sql(
        f"COPY (FROM '{source_dir}/product_stock.parquet') TO '{target_dir}/product_stock.parquet' {options}"
    )
    for table, overrides in COLUMN_OVERRIDES.items():
        replacements = ", ".join(
            f"{expression} AS {name}" for name, expression in overrides.items()
        )
        query = " UNION ALL ".join(
            f"SELECT * EXCLUDE (copy) REPLACE ({replacements}) "
            f"FROM (SELECT *, {copy} AS copy FROM '{source_dir}/{table}.parquet')"
            for copy in range(num_copies)
        )
        duckdb.sql(f"COPY ({query}) TO '{target_dir}/{table}.parquet' {options}")
    return target_dir


if __name__ == "__main__":
    write_skewed_shop(sys.argv[1], sys.argv[2], int(sys.argv[3]))
