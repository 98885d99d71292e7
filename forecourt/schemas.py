"""Declared schemas for the stored tables and the landing area."""

from collections.abc import Mapping, Set

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

AUDIT_COLUMNS: Columns = {
    "created_at": "timestamp_ntz",
    "last_updated_at": "timestamp_ntz",
}

LANDING_COLUMNS: Columns = {
    "object_key": "string",
    "last_modified": "timestamp_ntz",
    "content": "binary",
}

# Columns allowed in each table's source files. Audit columns are added at load time.
DECLARED_TABLES: Mapping[str, Columns] = {
    "ads_data": {
        "ad_id": "bigint",
        "dealer_id": "bigint",
        "photo_count": "bigint",
        "create_date": "date",
    },
    "dealer_activity": {
        "id": "bigint",
        "dealer_id": "bigint",
        "total_time_spend": "bigint",
        "total_visits": "bigint",
        "date": "date",
    },
    "billing_data": {
        "invoice_no": "bigint",
        "dealer_id": "bigint",
        "invoice_amount": "double",
        "invoice_date": "date",
        "payment_due_date": "timestamp_ntz",
        "payment_date": "timestamp_ntz",
    },
    "omniture_data": {
        "id": "bigint",
        "dealer_id": "bigint",
        "hit_date": "timestamp_ntz",
        "create_date": "date",
        "date": "date",
        "visitor_id": "bigint",
        "ad_id": "bigint",
        "page_path": "string",
    },
    "co_op_data": {
        "id": "bigint",
        "dealer_id": "bigint",
        "co_op_date": "date",
        "claim_amount": "double",
        "remark": "string",
    },
    "dealer_master": {
        "dealer_id": "bigint",
        "dealer_name": "string",
        "realm_name": "string",
        "category_name": "string",
        "parent_dealer_id": "bigint",
        "signup_date": "date",
        "cancel_date": "date",
    },
    "realm_type": {"id": "bigint", "name": "string"},
    "category": {"id": "bigint", "name": "string"},
    "dealer_rep_manager_mapping": {
        "dealer_id": "bigint",
        "rep_id": "bigint",
        "manager_id": "bigint",
        "assigned_date": "date",
    },
    "rep_master": {"rep_id": "bigint", "name": "string"},
    "manager_master": {"manager_id": "bigint", "name": "string"},
}

# Maps each fact table to its event date column.
FACT_DATES: Mapping[str, str] = {
    "ads_data": "create_date",
    "dealer_activity": "date",
    "billing_data": "invoice_date",
    "omniture_data": "hit_date",
    "co_op_data": "co_op_date",
}


def stored_columns(table: str) -> Columns:
    """Return a declared table's columns followed by the audit columns."""
    return {**DECLARED_TABLES[table], **AUDIT_COLUMNS}


def row_id(table: str) -> str:
    """Return the name of a table's id column. Loads are append-only, so ids are not guaranteed to be unique."""
    return next(iter(DECLARED_TABLES[table]))


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark SQL treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def widest_type(data_types: Set[str]) -> str:
    """Return the common supertype. A mix of bigint and double widens to double, and any other mix to string."""
    if len(data_types) == 1:
        return next(iter(data_types))
    return "double" if data_types == {"bigint", "double"} else "string"
