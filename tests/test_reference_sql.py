"""Each query against its reference SQL (DuckDB over the same tables)."""

import pytest

from lakeshore.plans import customers, history, products, retail_reports, sales, star
from tests.conftest import compare_with_sql

SALES_CASES = [
    (sales.sales_filter_split, sales.SALES_FILTER_SPLIT_SQL),
    (sales.metric_query, sales.METRIC_QUERY_SQL),
    (sales.sales_not_null_check, sales.SALES_NOT_NULL_SQL),
    (sales.stock_primary_key_check, sales.STOCK_PRIMARY_KEY_SQL),
    (sales.foreign_key_check, sales.FOREIGN_KEY_SQL),
    (sales.net_sales_by_store, sales.NET_SALES_BY_STORE_SQL),
    (sales.order_month_revenue, sales.ORDER_MONTH_REVENUE_SQL),
    (sales.late_arrivals_report, sales.LATE_ARRIVALS_SQL),
    (sales.duplicate_file_report, sales.DUPLICATE_FILES_SQL),
    (sales.sales_rescued_data, sales.SALES_RESCUED_SQL),
    (sales.sales_json_export, sales.SALES_JSON_EXPORT_SQL),
    (sales.store_insert_values, sales.STORE_INSERT_VALUES_SQL),
    (sales.census_prep_flow, sales.CENSUS_PREP_FLOW_SQL),
    (sales.prep_flow_sql_source, sales.PREP_FLOW_SQL_SOURCE_SQL),
    (history.snapshot_history, history.SNAPSHOT_HISTORY_SQL),
    (history.read_as_of_version, history.READ_AS_OF_VERSION_SQL),
    (history.read_as_of_time, history.READ_AS_OF_TIME_SQL),
    (history.restore_snapshot, history.RESTORE_SNAPSHOT_SQL),
    (history.expire_snapshots, history.EXPIRE_SNAPSHOTS_SQL),
    (products.products_scd1, products.PRODUCTS_SCD1_SQL),
    (products.product_master_merge, products.PRODUCT_MASTER_MERGE_SQL),
    (star.inventory_fact, star.INVENTORY_FACT_SQL),
    (star.store_dimension, star.STORE_DIMENSION_SQL),
    (retail_reports.stock_outs_by_store, retail_reports.STOCK_OUTS_BY_STORE_SQL),
    (retail_reports.return_reason_summary, retail_reports.RETURN_REASON_SUMMARY_SQL),
]

CUSTOMER_CASES = [
    (customers.customers_scd2, customers.CUSTOMERS_SCD2_SQL),
    (customers.customers_current_from_history, customers.CURRENT_CUSTOMERS_SQL),
    (customers.customer_country_counts, customers.CUSTOMER_COUNTRY_COUNTS_SQL),
    (customers.mask_email, customers.MASK_EMAIL_SQL),
    (customers.mask_keep_last, customers.MASK_KEEP_LAST_SQL),
    (customers.mask_keep_first, customers.MASK_KEEP_FIRST_SQL),
    (customers.customers_redacted_view, customers.CUSTOMERS_REDACTED_VIEW_SQL),
    (customers.customers_geo_view, customers.CUSTOMERS_GEO_VIEW_SQL),
    (customers.customers_masked_view, customers.CUSTOMERS_MASKED_VIEW_SQL),
    (customers.customers_by_country_param, customers.CUSTOMERS_BY_COUNTRY_SQL),
    (customers.customers_csv_export, customers.CUSTOMERS_CSV_EXPORT_SQL),
    (customers.export_append_japan, customers.EXPORT_APPEND_CHECKED_SQL),
    (customers.customers_sheet_export, customers.CUSTOMERS_SHEET_EXPORT_SQL),
    (star.date_dimension, star.DATE_DIMENSION_SQL),
    (star.product_dimension, star.PRODUCT_DIMENSION_SQL),
    (star.customer_dimension, star.CUSTOMER_DIMENSION_SQL),
    (star.sales_fact, star.SALES_FACT_SQL),
    (star.returns_fact, star.RETURNS_FACT_SQL),
    (star.star_join, star.STAR_JOIN_SQL),
    (star.monthly_revenue_by_category, star.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    (star.return_rate_by_category, star.RETURN_RATE_BY_CATEGORY_SQL),
    (star.store_channel_sales, star.STORE_CHANNEL_SALES_SQL),
    (star.customer_segment_sales, star.CUSTOMER_SEGMENT_SALES_SQL),
    (retail_reports.brand_monthly_sales, retail_reports.BRAND_MONTHLY_SALES_SQL),
    (retail_reports.customer_cohort_revenue, retail_reports.CUSTOMER_COHORT_REVENUE_SQL),
    (retail_reports.stock_coverage_report, retail_reports.STOCK_COVERAGE_REPORT_SQL),
    (retail_reports.lapsed_customers, retail_reports.LAPSED_CUSTOMERS_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", SALES_CASES + CUSTOMER_CASES, ids=_id)
def test_matches_reference_sql(spark, sf01, case):
    fn, sql = case
    compare_with_sql(fn(spark, sf01), sf01, sql)


@pytest.mark.parametrize("case", SALES_CASES, ids=_id)
def test_odd_rows_match_reference_sql(spark, odd, case):
    fn, sql = case
    compare_with_sql(fn(spark, odd), odd, sql)


def test_odd_customer_feed_conflict_is_reported(spark, odd):
    with pytest.raises(Exception, match="conflicting change events"):
        customers.customers_scd2(spark, odd).collect()


def test_odd_sales_line_conflict_is_reported(spark, odd):
    # The odd tables repeat one transaction with a NULL and a zero discount.
    with pytest.raises(Exception, match="two different sales lines"):
        star.fact_sales_of(spark, odd).count()
