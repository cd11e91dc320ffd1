"""Diagnostic queries that run each of the models' cleaning rules in isolation.

Use these to debug a suspicious value in the star schema. Each applies one rule to the raw tables
and returns either its input and output side by side or the row count per outcome.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates, money
from starloom.functions.keys import surrogate_key
from starloom.functions.numbers import parse_numeric
from starloom.functions.text import UNKNOWN, blank_to_unknown, decode_codes, full_name
from starloom.models import dimensions, facts
from starloom.operators import relational
from starloom.operators.joins import lookup_join
from starloom.sources.raw import RawTables
from starloom.sources.schemas import LINE_KEY
from starloom.warehouse import YEAR_END


def trace_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer columns that have defaults, with the defaults applied."""
    filled_df = relational.fill_defaults(
        _read_customers(spark, source), dimensions.CUSTOMER_DEFAULTS
    )
    return filled_df.select("customer_key", *dimensions.CUSTOMER_DEFAULTS)


def trace_blanks(spark: SparkSession, source: str, column: str = "city") -> DataFrame:
    """Return each distinct value of a customer column and its label, mapping blanks to Unknown."""
    return _count_by_input(
        _read_customers(spark, source), [column], label=blank_to_unknown(F.col(column))
    )


def trace_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return each combination of marital status and gender codes with its decoded values."""
    return _count_by_input(
        _read_customers(spark, source),
        ["marital_status", "gender"],
        marital_status_desc=decode_codes(
            F.col("marital_status"), dimensions.MARITAL_STATUSES
        ),
        gender_desc=decode_codes(F.col("gender"), dimensions.GENDERS),
    )


def trace_full_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's name parts and the resulting full name."""
    name_columns = ["prefix", "first_name", "last_name"]
    name = full_name(*map(F.col, name_columns)).alias("full_name")
    return _read_customers(spark, source).select("customer_key", *name_columns, name)


def trace_birthdays(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw birth date and its parsed value."""
    parsed_date = dates.parse_date_or_default(F.col("birth_date"))
    return _count_by_input(
        _read_customers(spark, source), ["birth_date"], parsed=parsed_date
    )


def trace_ages(
    spark: SparkSession, source: str, run_time: datetime = YEAR_END
) -> DataFrame:
    """Count customers by age. Age is null when the birth date is unknown."""
    age = dates.age_years(dates.parse_date_or_default(F.col("birth_date")), run_time)
    return _count_by_input(
        _read_customers(spark, source).withColumn("age", age), ["age"]
    )


def trace_incomes(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw income and its parsed numeric value."""
    income = parse_numeric(F.col("annual_income"))
    return _count_by_input(
        _read_customers(spark, source), ["annual_income"], yearly_income=income
    )


def trace_income_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer count and the minimum and maximum income for each income group."""
    return (
        dimensions.household_attributes(_read_customers(spark, source))
        .groupBy("income_group")
        .agg(
            F.count("*").alias("row_count"),
            F.min("yearly_income").alias("lowest_income"),
            F.max("yearly_income").alias("highest_income"),
        )
    )


def trace_load_date(
    spark: SparkSession, source: str, run_time: datetime = YEAR_END
) -> DataFrame:
    """Return the `load_date` that a run at `run_time` assigns to each yearly table's lines."""
    lines = dimensions.with_load_date(RawTables(spark, source).sales(), run_time)
    return _count_by_input(lines, ["source_table", "load_date"])


def trace_unknown_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return customer keys and names, plus the unknown member row."""
    names_df = trace_full_names(spark, source).select("customer_key", "full_name")
    unknown_member = {"customer_key": dimensions.UNKNOWN_KEY, "full_name": UNKNOWN}
    return relational.union_literal_rows(names_df, [unknown_member])


def trace_product_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Count order lines by subcategory and category before defaults, so orphans appear as null."""
    raw = RawTables(spark, source)
    hierarchy_df = dimensions.product_hierarchy(
        *map(raw.read, ("products", "product_subcategories", "product_categories"))
    )
    level_columns = [name for name in hierarchy_df.columns if "category" in name]
    lines = raw.sales().select("product_key")
    return _count_by_input(
        lookup_join(
            lines, hierarchy_df.select("product_key", *level_columns), "product_key"
        ),
        level_columns,
    )


def trace_geography_paths(spark: SparkSession, source: str) -> DataFrame:
    """Count order lines by geography path (continent > country > region)."""
    raw = RawTables(spark, source)
    territories = dimensions.territory_dimension(raw.read("territories"), YEAR_END)
    paths_df = territories.select("territory_key", "geography_path")
    return _count_by_input(
        lookup_join(raw.sales(), paths_df, "territory_key"), ["geography_path"]
    )


def trace_unioned_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the unioned order lines that feed the fact build, each with its source table."""
    return RawTables(spark, source).sales()


def trace_required_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count the lines per yearly table with both required keys and an order date, valid or not."""
    lines = RawTables(spark, source).sales()
    non_null_df = relational.drop_null_keys(lines, ["order_date", *facts.REQUIRED_KEYS])
    return _count_by_input(non_null_df, ["source_table"])


def trace_date_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct raw order date and its date key, which is null for invalid dates."""
    key = dates.date_key(dates.real_date(F.col("order_date")))
    return _count_by_input(
        RawTables(spark, source).sales(), ["order_date"], date_key=key
    )


def trace_sales_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return each fact row's surrogate key and the columns it is derived from."""
    lines = facts.accepted_lines(RawTables(spark, source).sales())
    key = surrogate_key(facts.SALES_KEY_COLUMNS).alias("sales_key")
    return lines.select(*facts.SALES_KEY_COLUMNS, key)


def trace_line_measures(spark: SparkSession, source: str) -> DataFrame:
    """Return each fact row's quantity, price and cost, and the derived sales, cost and profit."""
    input_columns = ["order_quantity", "unit_price", "product_standard_cost"]
    return _select_line_measures(
        spark, source, *input_columns, *money.line_measures(*map(F.col, input_columns))
    )


def trace_net_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return each fact row's sales, discount and net sales."""
    return _select_line_measures(
        spark, source, "sales_amount", "discount_amount", "net_sales_amount"
    )


def trace_margins(spark: SparkSession, source: str) -> DataFrame:
    """Return each fact row's sales, profit and profit margin."""
    return _select_line_measures(
        spark, source, "sales_amount", "profit_amount", "profit_margin_percent"
    )


def _read_customers(spark: SparkSession, source: str) -> DataFrame:
    return RawTables(spark, source).read("customers")


def _select_line_measures(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    lines = facts.accepted_lines(RawTables(spark, source).sales())
    return facts.with_measures(lines).select(*LINE_KEY, *columns)


def _count_by_input(
    rows: DataFrame, input_columns: list[str], **outputs: Column
) -> DataFrame:
    """Count rows per distinct input, then evaluate `outputs` once per group."""
    counts_df = rows.groupBy(*input_columns).agg(F.count("*").alias("row_count"))
    return counts_df.withColumns(outputs).select(*input_columns, *outputs, "row_count")
