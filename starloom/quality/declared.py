"""Checks that the star schema must pass, defined as `{table: {column: [check names]}}`."""

KEY_CHECKS = {
    "dim_customer": {"customer_key": ["unique", "not_null"]},
    "dim_product": {"product_key": ["unique", "not_null"]},
    "dim_territory": {"territory_key": ["unique", "not_null"]},
    "dim_date": {"date_key": ["unique", "not_null"]},
    "fact_sales": {"sales_key": ["unique", "not_null"]},
}
