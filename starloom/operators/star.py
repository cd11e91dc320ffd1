"""Query a fact table and its dimensions by attribute name."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.relational import filter_equals

# Special measure that counts fact rows instead of summing a column.
LINE_COUNT = "line_count"


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its join key and attribute columns.

    Set `large` for a dimension that grows with the business, so that facts are pre-aggregated
    before the join.
    """

    load: Callable[[], DataFrame]
    key: str
    attributes: Sequence[str]
    large: bool = False


@dataclass(frozen=True)
class Star:
    """A star schema queried with inner joins: a fact row counts once per match, or is dropped.

    Only dimensions whose attributes the query references are joined, since every extra join would
    drop the fact rows that have no match in that dimension.
    """

    facts: DataFrame
    dimensions: Sequence[Dimension]

    def join(
        self, columns: Sequence[str], where: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Select fact columns and dimension attributes, applying the equality filters in `where`."""
        df, lookups = self._parts(columns, where or {})
        for dimension, lookup_df in lookups:
            df = lookup_join(df, lookup_df, dimension.key)
        return df.select(*columns)

    def summarise(
        self,
        by: Sequence[str],
        measures: Mapping[str, str],
        where: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Sum fact columns by attributes; `measures` maps each output column to a fact column.

        Small dimensions are joined in the stage that scans the facts. For a large dimension, facts
        are pre-aggregated by join key and duplicate dimension rows are collapsed into a weight.
        This avoids skewed tasks from hot keys on either side of the join.
        """
        df, lookups = self._parts([*by, *measures.values()], where or {})
        large_lookups = [
            (dimension, lookup_df)
            for dimension, lookup_df in lookups
            if dimension.large
        ]
        for dimension, lookup_df in lookups:
            if not dimension.large:
                df = lookup_join(df, lookup_df, dimension.key)
        if not large_lookups:
            return df.groupBy(*by).agg(*measure_aggregates(measures))
        grain = [name for name in by if name in df.columns] + [
            d.key for d, _ in large_lookups
        ]
        df = df.groupBy(*dict.fromkeys(grain)).agg(*measure_aggregates(measures))
        weighted_measures = {name: F.col(name) * F.col("_copies") for name in measures}
        for dimension, lookup_df in large_lookups:
            weights_df = lookup_df.groupBy(*lookup_df.columns).agg(
                F.count("*").alias("_copies")
            )
            df = (
                df.join(weights_df, dimension.key)
                .withColumns(weighted_measures)
                .drop("_copies")
            )
        return df.groupBy(*by).agg(*[F.sum(name).alias(name) for name in measures])

    def _parts(
        self, columns: Sequence[str], where: Mapping[str, Any]
    ) -> tuple[DataFrame, list[tuple[Dimension, DataFrame]]]:
        """Return the facts and required dimensions, with filters and column pruning applied."""
        fact_filters, lookups = dict(where), []
        for dimension in self.dimensions:
            dim_filters = {
                name: fact_filters.pop(name)
                for name in dimension.attributes
                if name in fact_filters
            }
            selected_attributes = [
                name for name in dimension.attributes if name in columns
            ]
            if dim_filters or selected_attributes:
                dim_df = filter_equals(dimension.load(), dim_filters)
                lookups.append(
                    (dimension, dim_df.select(dimension.key, *selected_attributes))
                )
        required_columns = {*columns, *(dimension.key for dimension, _ in lookups)}
        facts_df = filter_equals(self.facts, fact_filters)
        return (
            facts_df.select(
                [name for name in facts_df.columns if name in required_columns]
            ),
            lookups,
        )


def measure_aggregates(measures: Mapping[str, str]) -> list[Column]:
    """Build aggregate expressions from a mapping of output column to fact column or `LINE_COUNT`."""
    return [
        (F.count("*") if column == LINE_COUNT else F.sum(column)).alias(name)
        for name, column in measures.items()
    ]
