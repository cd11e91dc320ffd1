"""Registry of all jobs, grouped by category.

Each job takes a SparkSession and an input folder (or catalog database), provides defaults for all
other parameters, and returns a DataFrame. The CLI exposes one command per job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from starloom.gold import customers as gold_customers
from starloom.gold import estimates, orders, periods, products
from starloom.incremental import customers as changing_customers
from starloom.incremental import facts as changing_facts
from starloom.incremental import compaction, deliveries, preview, replay
from starloom.ingest import (
    audits,
    detection,
    load,
    outliers,
    parquet,
    rewrite,
    transcode,
)
from starloom.ingest import traces as load_traces
from starloom.learning import forecast, recommendations, repeat_purchase, segments
from starloom.models import jobs as models
from starloom.models import traces as model_traces
from starloom.olap import adhoc, navigation, reports
from starloom.plans import build, refresh, reporting, sync
from starloom.quality import coverage, freshness, identity, inventory, keys, values
from starloom.streaming import customers as customer_stream
from starloom.streaming import exports as export_stream
from starloom.streaming import feed, monitor

Job = Callable[..., DataFrame]


def _get_trace_jobs(module) -> tuple[Job, ...]:
    return tuple(job for name, job in vars(module).items() if name.startswith("trace_"))


JOBS_BY_CATEGORY: Mapping[str, tuple[Job, ...]] = {
    "Loading": (
        load.ingest_directory,
        load.load_bronze_sales,
        load.load_bronze_customers,
        load.ingest_detected_encodings,
        parquet.copy_sources,
        parquet.read_source,
        audits.infer_column_types,
        outliers.type_outliers,
        outliers.csv_unfit_values,
        audits.csv_bad_lines,
        audits.csv_schema_drift,
        audits.encoding_audit,
        detection.detect_file_encoding,
        detection.high_byte_profile,
        transcode.transcode_utf8,
        transcode.convert_detected_encoding,
        rewrite.standardize_exports,
    ),
    "Star schema": (
        refresh.build_warehouse,
        build.build_silver,
        reporting.build_gold,
        models.dim_customer,
        models.dim_product,
        models.dim_territory,
        models.dim_date,
        models.dim_date_from_sales,
        models.fact_sales,
        models.fact_rejects,
        models.customer_income_bands,
        models.materialize_view,
    ),
    "Reports": (
        navigation.olap_rollup,
        navigation.olap_drilldown,
        navigation.olap_slice,
        navigation.olap_dice,
        navigation.olap_pivot,
        reports.star_join,
        reports.olap_cube,
        reports.olap_geography_subtotals,
        reports.top_products_per_country,
        reports.sales_by_demographics,
        reports.sales_with_unknown_member,
        adhoc.ranked_totals,
        adhoc.top_totals,
        adhoc.store_totals,
        adhoc.export_columns,
        adhoc.matching_rows,
    ),
    "Data quality": (
        keys.check_report,
        keys.check_unique,
        keys.check_not_null,
        keys.check_relationships,
        values.check_accepted_values,
        values.check_order_consistency,
        values.check_list_prices,
        coverage.reconcile_sales,
        coverage.calendar_gaps,
        freshness.source_freshness,
        inventory.table_row_counts,
        inventory.table_preview,
        inventory.column_profile,
        identity.customer_identity_clusters,
        identity.customer_golden_records,
    ),
    "Incremental loads": (
        sync.sync_export_folder,
        deliveries.refresh_warehouse,
        changing_facts.maintain_sales_tables,
        compaction.compact_warehouse,
        replay.replay_rejected_sales,
        changing_facts.fact_sales_incremental,
        preview.feed_merge_preview,
        changing_facts.fact_sales_merge,
        changing_facts.gold_incremental_refresh,
        changing_customers.dim_customer_upsert,
        changing_customers.dim_customer_scd2,
        changing_customers.sales_as_of_customer,
        changing_customers.inferred_customers,
    ),
    "Business summaries": (
        periods.gold_daily_sales,
        periods.gold_monthly_growth,
        periods.gold_dashboard_kpis,
        orders.gold_order_summary,
        gold_customers.gold_customer_rfm,
        gold_customers.gold_cohort_retention,
        products.gold_product_abc,
        products.gold_product_pairs,
        products.frequent_product_sets,
        estimates.approx_distinct_customers,
        estimates.approx_order_value_quantiles,
        estimates.approx_heavy_keys,
    ),
    "Streams": (
        export_stream.stream_csv_ingest,
        feed.stream_fact_append,
        feed.stream_fact_upsert,
        feed.stream_daily_sales,
        monitor.stream_feed_monitor,
        customer_stream.stream_customer_history,
    ),
    "Learned models": (
        segments.customer_segments,
        repeat_purchase.repeat_purchase_model,
        forecast.sales_forecast,
        recommendations.product_recommendations,
    ),
    "Traces of single rules": (
        *_get_trace_jobs(load_traces),
        *_get_trace_jobs(model_traces),
    ),
}

JOBS: Mapping[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
