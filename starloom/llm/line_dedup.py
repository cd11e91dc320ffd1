"""Remove boilerplate lines, such as menus and footers, that repeat across a site's pages."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import unwrap_rows, wrap_rows
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchDir

_TRIM_CHARS = " \t\r"


def remove_boilerplate(
    docs: DataFrame,
    site: Column,
    ratio: float = 0.01,
    min_pages: int = 3,
    classes: DataFrame | None = None,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `ratio` of the same site's pages.

    Each row is a page, and `site` is the grouping key, such as a source or `extract_host` of a URL.
    A line must also appear on at least `min_pages` pages; otherwise every line on a small site
    would exceed the ratio. Text is split on line feeds, and lines are compared by 64-bit hash after
    trimming spaces, tabs and carriage returns. A `removed_lines` count is added, and the remaining
    text is preserved byte for byte.

    `classes` maps each `doc_id` to a `component_id`, as returned by `near_duplicate_classes`. When
    it is provided, a site's rows in the same cluster count as one page, so exact and near
    duplicates do not cause their content to be treated as boilerplate. Rows with a null ID count as
    one page if their texts are identical.

    Line counts use partial aggregation, so a skewed site or very frequent line costs one row per
    task. Regardless of page count, a site's number of boilerplate lines is below its mean lines per
    page divided by `ratio`. The per-site lists are broadcast if small enough, which avoids
    shuffling the texts.

    A null text remains null and counts as a page. Blank lines and lines at exactly `ratio` are
    kept. A line is counted once per page but every occurrence is removed, so a text of any length
    can become empty. Duplicate rows count as separate pages, and null sites form their own group.
    Empty input produces no rows. Other columns pass through unless their names collide with an
    output column.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    pages = wrap_rows(docs, site=F.xxhash64(site), lines=F.split("text", "\n"))
    pages_to_count = pages
    line_hashes = F.array_distinct(F.transform("lines", _hash_line))
    page_count = F.count("*")
    if classes is not None:
        pages_to_count = _group_pages_by_cluster(pages, line_hashes, classes)
        line_hashes = F.col("keys")
        page_count = F.count_distinct("page")
    site_totals = pages_to_count.groupBy("site").agg(page_count.alias("total"))
    repeated_lines = (
        pages_to_count.withColumn("key", F.explode(line_hashes))
        .where(F.col("key") != F.xxhash64(F.lit("")))
        .groupBy("site", "key")
        .agg(page_count.alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    boilerplate = ScratchDir(docs.sparkSession).hold(
        repeated_lines.join(site_totals, "site")
        .where(F.col("pages") / F.col("total") > ratio)
        .groupBy("site")
        .agg(F.collect_list("key").alias("boilerplate"))
    )
    with_boilerplate = lookup_join(pages, boilerplate, "site", "left")
    return unwrap_rows(
        with_boilerplate.withColumn(
            "kept", _remove_lines(F.col("lines"), F.col("boilerplate"))
        ),
        text=F.array_join("kept", "\n"),
        removed_lines=F.coalesce(
            F.array_size("lines") - F.array_size("kept"), F.lit(0)
        ),
    )


def _group_pages_by_cluster(
    pages: DataFrame, line_hashes: Column, classes: DataFrame
) -> DataFrame:
    """Return each row's `site`, line hashes (`keys`) and a `page` ID shared across its cluster."""
    scratch = ScratchDir(pages.sparkSession)
    doc_id = F.col("row.doc_id").cast("long")
    page_id = F.coalesce(doc_id, F.xxhash64("lines")).alias("doc_id")
    hashed_pages = scratch.hold(
        pages.select("site", page_id, line_hashes.alias("keys"))
    )
    duplicates = classes.where(F.col("doc_id") != F.col("component_id"))
    canonical_ids = scratch.hold(
        duplicates.groupBy("doc_id").agg(F.min("component_id").alias("original"))
    )
    joined = lookup_join(hashed_pages, canonical_ids, "doc_id", "left")
    return joined.withColumn("page", F.coalesce("original", "doc_id"))


def _remove_lines(lines: Column, boilerplate: Column) -> Column:
    """Filter out the lines whose hashes are in `boilerplate`, which may be null."""

    def filter_by_hash(line_hashes: Column) -> Column:
        def drop_matches(matched_hashes: Column) -> Column:
            filtered = F.filter(
                lines,
                lambda _, index: ~F.array_contains(
                    matched_hashes, F.get(line_hashes, index)
                ),
            )
            return F.when(F.array_size(matched_hashes) > 0, filtered).otherwise(lines)

        return _let(F.array_intersect(line_hashes, boilerplate), drop_matches)

    return _let(F.transform(lines, _hash_line), filter_by_hash)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`, so Spark cannot inline it into a loop."""
    return F.transform(F.array(value), func)[0]


def _hash_line(line: Column) -> Column:
    """Hash the trimmed line. Trimming is slow and rarely needed, so it is applied conditionally."""
    padding_checks = [
        predicate(char)
        for char in _TRIM_CHARS
        for predicate in (line.startswith, line.endswith)
    ]
    is_padded = reduce(operator.or_, padding_checks)
    return F.xxhash64(
        F.when(is_padded, F.btrim(line, F.lit(_TRIM_CHARS))).otherwise(line)
    )
