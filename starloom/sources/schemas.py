"""Declared schemas of the raw tables. All columns are nullable and keys may have duplicates."""

from __future__ import annotations

import re
from collections.abc import Mapping

Columns = Mapping[str, str]

SALES_COLUMNS: Columns = {
    "order_date": "string",
    "order_number": "string",
    "order_line_item": "bigint",
    "product_key": "bigint",
    "customer_key": "bigint",
    "territory_key": "bigint",
    "order_quantity": "bigint",
    "unit_price": "double",
    "product_standard_cost": "double",
    "discount_amount": "double",
    "tax_amount": "double",
    "freight": "double",
}

CUSTOMER_COLUMNS: Columns = {
    "customer_key": "bigint",
    "prefix": "string",
    "first_name": "string",
    "last_name": "string",
    "email_address": "string",
    "birth_date": "string",
    "marital_status": "string",
    "gender": "string",
    "annual_income": "string",
    "total_children": "bigint",
    "education_level": "string",
    "occupation": "string",
    "home_owner": "string",
    "city": "string",
}

SALES_TABLES = ("sales_2015", "sales_2016", "sales_2017")

# Source tables of the star schema. Except in the sales tables, the first column is the key.
RAW_TABLES: Mapping[str, Columns] = {
    "calendar": {"calendar_date": "string"},
    "customers": CUSTOMER_COLUMNS,
    "products": {
        "product_key": "bigint",
        "product_name": "string",
        "product_subcategory_key": "bigint",
        "product_color": "string",
        "product_size": "string",
        "product_price": "double",
        "product_cost": "double",
    },
    "product_subcategories": {
        "product_subcategory_key": "bigint",
        "subcategory_name": "string",
        "product_category_key": "bigint",
    },
    "product_categories": {"product_category_key": "bigint", "category_name": "string"},
    "territories": {
        "sales_territory_key": "bigint",
        "region": "string",
        "country": "string",
        "continent": "string",
    },
    **dict.fromkeys(SALES_TABLES, SALES_COLUMNS),
}

# Change feeds with records that arrive after the initial load of the raw tables.
FEEDS: Mapping[str, Columns] = {
    "sales_feed": {
        "feed_id": "bigint",
        "received_at": "timestamp_ntz",
        **SALES_COLUMNS,
    },
    "customer_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        **CUSTOMER_COLUMNS,
    },
}

SOURCES: Mapping[str, Columns] = {**RAW_TABLES, **FEEDS}

# Business key of an order line in the yearly tables and in the feed.
LINE_KEY = ("order_number", "order_line_item")

# The file each row was read from. This is the first column of tables with an inferred schema.
SOURCE_FILE_COLUMN = "_source_file"


def declared_columns(table: str) -> Columns:
    """Return a source's schema. Any `sales_<year>` uses the sales schema, including new years."""
    return SALES_COLUMNS if re.fullmatch(r"sales_\d{4}", table) else SOURCES[table]


def yearly_table(source: str) -> str:
    """Extract the yearly table name from a `source_table` value, or "" for a feed row."""
    return re.match(r"(sales_\d{4})?", source)[0]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())


def camel_case(name: str) -> str:
    """Convert a column name to its CSV export spelling, e.g. `order_date` to `OrderDate`."""
    return name.title().replace("_", "")
