"""Each report job returns the same rows as its plain SQL statement run in DuckDB."""

from __future__ import annotations

import pytest

from orderdeck.operators import report_sql as S
from orderdeck.plans import reports as R
from tests.compare import assert_same, duck

CASES = [
    (R.sales_summary_report, S.SALES_SUMMARY_SQL),
    (R.popular_items_report, S.POPULAR_ITEMS_SQL),
    (R.category_sales_report, S.CATEGORY_SALES_SQL),
    (R.period_sales_report, S.PERIOD_SALES_SQL),
    (R.best_sellers_report, S.BEST_SELLERS_SQL),
    (R.daily_sales_report, S.DAILY_SALES_SQL),
    (R.served_daily_sales_report, S.SERVED_DAILY_SALES_SQL),
    (R.monthly_sales_report, S.MONTHLY_SALES_SQL),
    (R.menu_performance_report, S.MENU_PERFORMANCE_SQL),
    (R.served_statistics_report, S.SERVED_STATISTICS_SQL),
    (R.settled_sales_total_report, S.SETTLED_SALES_TOTAL_SQL),
    (R.sales_ledger_report, S.SALES_LEDGER_SQL),
    (R.filter_orders_report, S.FILTER_ORDERS_SQL),
    (R.order_headers_report, S.ORDER_HEADERS_SQL),
    (R.order_lines_report, S.ORDER_LINES_SQL),
    (R.order_totals_report, S.ORDER_TOTALS_SQL),
    (R.order_history_report, S.ORDER_HISTORY_SQL),
    (R.closed_order_history_report, S.CLOSED_ORDER_HISTORY_SQL),
    (R.table_order_history_report, S.TABLE_ORDER_HISTORY_SQL),
    (R.user_order_history_report, S.USER_ORDER_HISTORY_SQL),
    (R.account_order_history_report, S.ACCOUNT_ORDER_HISTORY_SQL),
    (R.order_documents_report, S.ORDER_DOCUMENTS_SQL),
    (R.status_counts_report, S.STATUS_COUNTS_SQL),
    (R.status_queue_report, S.STATUS_QUEUE_SQL),
    (R.pending_notifications_report, S.PENDING_NOTIFICATIONS_SQL),
    (R.kitchen_queue_report, S.KITCHEN_QUEUE_SQL),
    (R.recent_orders_report, S.RECENT_ORDERS_SQL),
    (R.recent_order_totals_report, S.RECENT_ORDER_TOTALS_SQL),
    (R.recent_account_orders_report, S.RECENT_ACCOUNT_ORDERS_SQL),
    (R.reconcile_stored_totals_report, S.RECONCILE_STORED_TOTALS_SQL),
    (R.free_tables_report, S.FREE_TABLES_SQL),
    (R.busy_tables_report, S.BUSY_TABLES_SQL),
    (R.table_active_orders_report, S.TABLE_ACTIVE_ORDERS_SQL),
    (R.table_board_report, S.TABLE_BOARD_SQL),
    (R.latest_table_order_report, S.LATEST_TABLE_ORDER_SQL),
    (R.table_recent_orders_report, S.TABLE_RECENT_ORDERS_SQL),
    (R.available_items_report, S.AVAILABLE_ITEMS_SQL),
    (R.menu_catalog_report, S.MENU_CATALOG_SQL),
    (R.row_counts_report, S.ROW_COUNTS_SQL),
    (R.ledger_settled_sales_report, S.LEDGER_SETTLED_SALES_SQL),
    (R.pending_count_report, S.PENDING_COUNT_SQL),
    (R.order_history_range_report, S.ORDER_HISTORY_RANGE_SQL),
    (R.table_order_documents_report, S.TABLE_ORDER_DOCUMENTS_SQL),
    (R.monthly_period_sales_report, S.MONTHLY_PERIOD_SALES_SQL),
    (R.served_statistics_range_report, S.SERVED_STATISTICS_RANGE_SQL),
    (R.reconcile_payments_report, S.RECONCILE_PAYMENTS_SQL),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, where):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), where)
    assert_same(job(spark, root), duck(root), sql)
