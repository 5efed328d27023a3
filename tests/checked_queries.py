"""Map each query that has an exact result to its reference SQL."""

from siftmill.plans.access import check_sql as access_sql
from siftmill.plans.access import queries as access
from siftmill.plans.applog import check_sql as applog_sql
from siftmill.plans.applog import queries as applog
from siftmill.plans.catalogue import check_sql as catalogue_sql
from siftmill.plans.catalogue import queries as catalogue
from siftmill.plans.channels import check_sql as channels_sql
from siftmill.plans.channels import queries as channels
from siftmill.plans.documents import check_sql as documents_sql
from siftmill.plans.documents import queries as documents
from siftmill.plans.gateway import check_sql as gateway_sql
from siftmill.plans.gateway import queries as gateway
from siftmill.plans.hr import check_sql as hr_sql
from siftmill.plans.hr import queries as hr
from siftmill.plans.orders import check_sql as orders_sql
from siftmill.plans.orders import queries as orders
from siftmill.plans.sales import check_sql as sales_sql
from siftmill.plans.sales import queries as sales
from siftmill.plans.staff import check_sql as staff_sql
from siftmill.plans.staff import queries as staff
from siftmill.streaming import check_sql as streams_sql
from siftmill.streaming import queries as streams

REFERENCE_SQL_BY_QUERY = {
    orders.order_rollup_job: orders_sql.REGION_SUMMARY,
    orders.order_rollup_incremental_job: orders_sql.CATEGORY_SUMMARY,
    orders.large_csv_load_job: orders_sql.CHUNK_AUDIT,
    orders.load_test_orders_job: orders_sql.LOAD_TEST_FAULT_COUNTS,
    orders.orders_cleaned: orders_sql.CLEAN_ORDERS,
    orders.order_category_summary: orders_sql.CATEGORY_SUMMARY,
    orders.order_region_summary: orders_sql.REGION_SUMMARY,
    orders.order_hourly_summary: orders_sql.HOURLY_SUMMARY,
    orders.order_run_counts: orders_sql.RUN_COUNTS,
    orders.order_resend_conflicts: orders_sql.DUPLICATE_CONFLICTS,
    orders.orders_quarantine: orders_sql.QUARANTINED_ROWS,
    orders.invalid_rate_gate: orders_sql.INVALID_RATES,
    orders.volume_drop_alert: orders_sql.VOLUME_ALERTS,
    orders.order_feed_profile: orders_sql.FEED_PROFILE,
    orders.orders_never_resent: orders_sql.ORDERS_WITHOUT_DUPLICATES,
    orders.customer_latest_order: orders_sql.LATEST_PER_CUSTOMER,
    orders.customer_first_last: orders_sql.FIRST_AND_LAST_ATTRIBUTES,
    orders.repeat_customer_orders: orders_sql.REPEAT_CUSTOMER_ORDERS,
    orders.region_category_pivot: orders_sql.REVENUE_BY_REGION_AND_CATEGORY,
    orders.region_status_margins: orders_sql.COUNTS_BY_REGION_AND_STATUS,
    orders.payment_status_shares: orders_sql.PAYMENT_STATUS_SHARES,
    orders.orders_sorted_export: orders_sql.SORTED_EXPORT,
    orders.gated_daily_publish: orders_sql.GATED_REPORTS,
    orders.orders_daily_upsert: orders_sql.UPSERTED_ORDERS,
    orders.late_order_restatement: orders_sql.RESTATED_DAYS,
    sales.sales_cleaning_job: sales_sql.PRODUCT_TOTALS,
    sales.validated_sales_job: sales_sql.CATEGORY_SALES,
    sales.sales_first_lines: sales_sql.FIRST_LINES,
    sales.sales_cleaned: sales_sql.CLEAN_LINES,
    sales.validated_sales_cleaned: sales_sql.ACCEPTED_LINES,
    sales.sales_contract_violations: sales_sql.VIOLATIONS,
    gateway.request_log_job: gateway_sql.ENDPOINT_STATS,
    gateway.slow_requests: gateway_sql.SLOW_REQUESTS,
    gateway.endpoint_latency_spread: gateway_sql.LATENCY_STATS,
    gateway.requests_with_endpoint_stats: gateway_sql.REQUESTS_WITH_ENDPOINT_STATS,
    gateway.custom_group_reduction: gateway_sql.TRIMMED_MEANS,
    access.access_log_job: access_sql.USER_SUMMARY,
    access.access_cleaned: access_sql.CLEAN_EVENTS,
    access.hourly_access_report: access_sql.HOURLY_REPORT,
    access.access_distinct_rows: access_sql.DISTINCT_ROWS,
    applog.app_log_job: applog_sql.SERVER_METRICS,
    applog.app_log_parsed: applog_sql.PARSED_LINES,
    applog.app_log_skipped_lines: applog_sql.SKIPPED_LINES,
    applog.endpoint_report: applog_sql.ENDPOINT_RANKING,
    applog.anomaly_minutes: applog_sql.HIGH_ERROR_MINUTES,
    hr.hr_attendance_job: hr_sql.DEPARTMENT_REPORT,
    hr.hr_data_issues: hr_sql.DATA_ISSUES,
    hr.employee_work: hr_sql.EMPLOYEE_REPORT,
    hr.reporting_chain: hr_sql.TOP_MANAGERS,
    staff.staff_api_job: staff_sql.DEPARTMENT_REPORT,
    staff.employees_enriched: staff_sql.ENRICHED_EMPLOYEES,
    staff.api_department_master: staff_sql.DEPARTMENT_MASTER,
    staff.api_fetch_audit: staff_sql.FETCH_AUDIT,
    staff.learned_salary_imputation: staff_sql.PREDICTED_SALARIES,
    documents.order_documents_job: documents_sql.CUSTOMER_SPEND,
    documents.normalized_customers: documents_sql.CUSTOMER_TABLE,
    documents.normalized_orders: documents_sql.ORDER_TABLE,
    documents.normalized_order_items: documents_sql.ITEM_TABLE,
    documents.product_ranking: documents_sql.BEST_SELLERS,
    documents.order_document_issues: documents_sql.LOAD_ISSUES,
    catalogue.snapshot_cdc_job: catalogue_sql.CHANGE_REPORT,
    catalogue.nightly_cdc_job: catalogue_sql.NIGHTLY_SUMMARIES,
    catalogue.cdc_summary: catalogue_sql.CHANGE_COUNTS,
    catalogue.cdc_by_category: catalogue_sql.CHANGES_BY_CATEGORY,
    catalogue.cdc_column_frequency: catalogue_sql.COLUMN_CHANGE_FREQUENCY,
    catalogue.cdc_mean_price_crosstab: catalogue_sql.MEAN_PRICES,
    catalogue.cdc_stock_alert: catalogue_sql.STOCK_CHANGES,
    catalogue.cdc_fingerprint_diff: catalogue_sql.ROW_HASH_DIFF,
    catalogue.snapshots_side_by_side: catalogue_sql.SIDE_BY_SIDE,
    catalogue.cdc_backfill: catalogue_sql.CHANGE_COUNTS_PER_DATE,
    catalogue.cdc_price_audit: catalogue_sql.PRICE_CHANGES,
    catalogue.product_version_history: catalogue_sql.PRODUCT_VERSIONS,
    catalogue.cdc_timestamp_blind_spots: catalogue_sql.MISSED_CHANGES,
    catalogue.cdc_incremental_load: catalogue_sql.LOADED_PRODUCTS,
    catalogue.cdc_since_timestamp: catalogue_sql.EXTRACTS,
    catalogue.cdc_changelog_replay: catalogue_sql.REPLAYED_PRODUCTS,
    catalogue.changelog_snapshot_reconcile: catalogue_sql.REPLICA_DRIFT,
    catalogue.snapshot_csv_round_trip: catalogue_sql.ROUND_TRIP_SNAPSHOTS,
    catalogue.sql_over_snapshot_files: catalogue_sql.EXPENSIVE_PRODUCTS,
    catalogue.custom_row_rule: catalogue_sql.PRODUCT_LABELS,
    channels.orders_with_list_price: channels_sql.LIST_PRICE_COMPARISON,
    channels.catalogue_sell_through: channels_sql.SELL_THROUGH,
    channels.orphan_order_products: channels_sql.UNLISTED_PRODUCTS,
    channels.customer_channel_sets: channels_sql.CUSTOMER_CHANNEL_SEGMENTS,
    channels.all_channel_order_lines: channels_sql.ORDER_LINES,
    streams.stream_order_dedup: streams_sql.ACCEPTED_ORDERS,
    streams.stream_running_totals: streams_sql.RUNNING_TOTALS,
    streams.stream_hourly_sales: streams_sql.HOURLY_SALES,
    streams.stream_error_windows: streams_sql.ERROR_WINDOWS,
    streams.stream_changelog_apply: streams_sql.REPLICA,
    streams.stream_order_documents: streams_sql.ORDER_OVERVIEW,
}
