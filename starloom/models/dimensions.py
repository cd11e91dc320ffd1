"""Dimension builders. They clean values but keep all rows, including duplicate and null keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import dates
from starloom.functions.numbers import band, parse_numeric
from starloom.functions.text import (
    UNKNOWN,
    blank_to_unknown,
    decode_codes,
    full_name,
    hierarchy_path,
)
from starloom.operators.relational import (
    fill_defaults,
    flatten_hierarchy,
    lowest_per_key,
    project_rename,
    union_literal_rows,
)

# Key of the unknown member, used when a dimension member is missing.
UNKNOWN_KEY = -1

# Code mappings and null defaults for the customers table.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
GENDERS = {"M": "Male", "F": "Female"}
CUSTOMER_DEFAULTS = {
    "email_address": "",
    "marital_status": "U",
    "gender": "U",
    "education_level": UNKNOWN,
    "occupation": UNKNOWN,
    "home_owner": UNKNOWN,
}

# Each bound is the exclusive upper limit of the group at the same index. The last group has none.
INCOME_BOUNDS = (25_000, 75_000, 150_000)
INCOME_GROUPS = ("Low", "Medium", "High", "Very High")

PRODUCT_RENAMES = {
    "product_key": "product_key",
    "product_name": "product_name",
    "product_color": "color",
    "product_size": "size",
    "product_price": "product_price",
    "product_cost": "product_cost",
    "product_subcategory_key": "product_subcategory_key",
    "subcategory_name": "product_subcategory_name",
    "product_category_key": "product_category_key",
    "category_name": "product_category_name",
}
PRODUCT_DEFAULTS = {
    "color": "N/A",
    "size": "N/A",
    "product_subcategory_key": UNKNOWN_KEY,
    "product_subcategory_name": UNKNOWN,
    "product_category_key": UNKNOWN_KEY,
    "product_category_name": UNKNOWN,
}

GEOGRAPHY_COLUMNS = ("continent", "country", "region")


def with_load_date(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add a `load_date` audit column set to `run_time`."""
    return df.withColumn("load_date", dates.timestamp_literal(run_time))


def customer_dimension(
    customers: DataFrame, run_time: datetime, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Build the customer dimension with full names, defaults, birth dates, ages and decoded codes.

    Age is as of the year of `run_time`. `keep` lists additional input columns to pass through.
    """
    birth_date = dates.parse_date_or_default(F.col("birth_date"))
    cleaned_df = fill_defaults(customers, CUSTOMER_DEFAULTS).withColumn(
        "birth_date", birth_date
    )
    dimension_df = cleaned_df.select(
        "customer_key",
        full_name(F.col("prefix"), F.col("first_name"), F.col("last_name")).alias(
            "full_name"
        ),
        "first_name",
        "last_name",
        "email_address",
        "birth_date",
        dates.age_years(F.col("birth_date"), run_time).alias("age"),
        "marital_status",
        decode_codes(F.col("marital_status"), MARITAL_STATUSES).alias(
            "marital_status_desc"
        ),
        "gender",
        decode_codes(F.col("gender"), GENDERS).alias("gender_desc"),
        F.col("education_level").alias("education"),
        "occupation",
        "home_owner",
        "city",
        *keep,
    )
    return with_load_date(dimension_df, run_time)


def income_group(income: Column) -> Column:
    return band(income, INCOME_BOUNDS, INCOME_GROUPS)


def household_attributes(customers: DataFrame) -> DataFrame:
    """Return numeric income, income group and number of children. Missing values default to 0."""
    with_income = customers.withColumn(
        "yearly_income", parse_numeric(F.col("annual_income"))
    )
    return fill_defaults(with_income, {"total_children": 0}).select(
        "customer_key",
        "yearly_income",
        income_group(F.col("yearly_income")).alias("income_group"),
        "total_children",
    )


def product_hierarchy(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join each product to its subcategory and category, which are null for orphaned products."""
    levels = [
        (subcategories, "product_subcategory_key"),
        (categories, "product_category_key"),
    ]
    return project_rename(flatten_hierarchy(products, levels), PRODUCT_RENAMES)


def product_dimension(
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Build the flattened product dimension. Product name, price and cost have no defaults."""
    hierarchy_df = product_hierarchy(products, subcategories, categories)
    return with_load_date(fill_defaults(hierarchy_df, PRODUCT_DEFAULTS), run_time)


def territory_dimension(territories: DataFrame, run_time: datetime) -> DataFrame:
    """Build the territory dimension with its hierarchy path. Blank levels become Unknown."""
    dimension_df = territories.select(
        F.col("sales_territory_key").alias("territory_key"),
        *[blank_to_unknown(F.col(level)).alias(level) for level in GEOGRAPHY_COLUMNS],
        hierarchy_path([F.col(level) for level in GEOGRAPHY_COLUMNS]).alias(
            "geography_path"
        ),
    )
    return with_load_date(dimension_df, run_time)


def territory_members(dimension: DataFrame) -> DataFrame:
    """Deduplicate by territory key and add the unknown member for facts with no known territory."""
    known_df = dimension.where(F.col("territory_key") != UNKNOWN_KEY).drop("load_date")
    unknown_member = {
        "territory_key": UNKNOWN_KEY,
        **dict.fromkeys(GEOGRAPHY_COLUMNS, UNKNOWN),
        "geography_path": " > ".join([UNKNOWN] * len(GEOGRAPHY_COLUMNS)),
    }
    deduplicated_df = lowest_per_key(known_df, ["territory_key"], ["geography_path"])
    return union_literal_rows(deduplicated_df, [unknown_member])


def date_dimension(calendar: DataFrame) -> DataFrame:
    """Build the date dimension with one row per valid calendar date. Gaps are not filled."""
    days = calendar.select(dates.real_date(F.col("calendar_date")).alias("day"))
    return derive_date_attributes(days.dropna().distinct())


def generate_date_spine(df: DataFrame, day: Column) -> DataFrame:
    """Generate every date from the minimum to the maximum `day` in `df` (under four million)."""
    date_range_df = df.agg(F.sequence(F.min(day), F.max(day)).alias("days"))
    return date_range_df.select(F.explode("days").alias("day"))


def derive_date_attributes(days: DataFrame) -> DataFrame:
    """Derive the date dimension columns from `day`."""
    day = F.col("day")
    return days.select(
        dates.date_key(day).alias("date_key"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
    )
