"""The reporting layer: Spark SQL models built on the star schema or on other models.

A model references its dependencies in braces. It is published as a view unless `is_table` is set.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from starloom.sources.views import build_filter_sql


@dataclass(frozen=True)
class Report:
    """A SQL model. `sales` is an optional expression summed to reconcile it with the facts."""

    sql: str
    sales: str | None = None
    is_table: bool = False

    @property
    def parents(self) -> list[str]:
        return sorted(
            {name for _, name, _, _ in string.Formatter().parse(self.sql) if name}
        )


REPORTS: Mapping[str, Report] = {
    "olap_rollup": Report(
        """
        SELECT year, quarter, sum(sales_amount) AS total_sales, sum(profit_amount) AS total_profit
        FROM {fact_sales} JOIN {dim_date} USING (date_key)
        GROUP BY ALL
        """,
        sales="total_sales",
    ),
    "olap_drilldown": Report(
        """
        SELECT product_category_name, product_name,
            sum(order_quantity) AS units_sold, sum(sales_amount) AS revenue
        FROM {fact_sales} JOIN {dim_product} USING (product_key)
        WHERE product_category_name = 'Bikes'
        GROUP BY ALL
        ORDER BY revenue DESC, product_name NULLS LAST
        LIMIT 10
        """,
        sales="revenue",
    ),
    "olap_slice": Report(
        """
        SELECT product_category_name, country, sum(sales_amount) AS total_sales
        FROM {fact_sales}
        JOIN {dim_date} USING (date_key)
        JOIN {dim_product} USING (product_key)
        JOIN {dim_territory} USING (territory_key)
        WHERE year = 2016 AND date_key BETWEEN 20160101 AND 20161231
        GROUP BY ALL
        """,
        sales="total_sales",
        is_table=True,
    ),
    # Pre-aggregate facts per customer before joining the large customer dimension.
    "olap_dice": Report(
        """
        SELECT month_name, city, sum(sales) AS sales, sum(profit) AS profit
        FROM (
            SELECT month_name, customer_key, sum(sales_amount) AS sales, sum(profit_amount) AS profit
            FROM {fact_sales}
            JOIN {dim_date} USING (date_key)
            JOIN {dim_product} USING (product_key)
            JOIN {dim_territory} USING (territory_key)
            WHERE year = 2016 AND quarter = 1 AND date_key BETWEEN 20160101 AND 20160331
                AND product_category_name = 'Bikes' AND country = 'United States'
            GROUP BY ALL
        ) JOIN {dim_customer} USING (customer_key)
        GROUP BY ALL
        """,
        sales="sales",
        is_table=True,
    ),
    "olap_pivot": Report(
        """
        SELECT product_category_name,
            sum(if(year = 2015, sales_amount, 0)) AS sales_2015,
            sum(if(year = 2016, sales_amount, 0)) AS sales_2016,
            sum(if(year = 2017, sales_amount, 0)) AS sales_2017
        FROM {fact_sales} JOIN {dim_date} USING (date_key) JOIN {dim_product} USING (product_key)
        GROUP BY ALL
        """,
        sales="sales_2015 + sales_2016 + sales_2017",
        is_table=True,
    ),
    "bike_products": Report(
        build_filter_sql("dim_product", {"product_category_name": "Bikes"})
    ),
    "walk_in_sales": Report(
        build_filter_sql("fact_sales", {"customer_key": 1}), "sales_amount"
    ),
    "first_quarters": Report(
        build_filter_sql("olap_rollup", {"quarter": 1}), "total_sales"
    ),
}
