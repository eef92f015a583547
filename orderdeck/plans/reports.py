"""Report jobs: each reads a snapshot folder and returns one result frame.

Each function takes ``(spark, root)`` where ``root`` is the folder holding the
tables as ``<name>.parquet``, and runs its operator with the standard
parameters below.  The operators themselves take a :class:`Snapshot`, so
other parameters are one call away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdeck.operators import catalog, floor, orders, sales
from orderdeck.sources.tables import read_snapshot

#: Date range of the standard quarterly sales report (inclusive calendar dates).
REPORT_START = "2024-03-01"
REPORT_END = "2024-05-31"


def _m(spark: SparkSession, root: str):
    return read_snapshot(spark, root)


# Sales -------------------------------------------------------------------

def sales_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Headline revenue, orders and units of the report range (orders not cancelled)."""
    return sales.sales_summary(_m(spark, root), REPORT_START, REPORT_END)


def popular_items_report(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per menu item sold in the report range."""
    return sales.popular_items(_m(spark, root), REPORT_START, REPORT_END)


def category_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per menu category in the report range."""
    return sales.category_sales(_m(spark, root), REPORT_START, REPORT_END)


def period_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day of the report range, oldest first."""
    return sales.period_sales(_m(spark, root), REPORT_START, REPORT_END)


def best_sellers_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling items of the report range, ranked."""
    return sales.best_sellers(_m(spark, root), REPORT_START, REPORT_END)


def daily_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the 30 latest days with sales, newest first."""
    return sales.daily_sales(_m(spark, root))


def served_daily_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day over served orders, all time, newest first."""
    return sales.served_daily_sales(_m(spark, root))


def monthly_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month over orders not cancelled, newest first."""
    return sales.monthly_sales(_m(spark, root))


def menu_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue of every menu item over all orders, zeros when unsold."""
    return sales.menu_performance(_m(spark, root))


def served_statistics_report(spark: SparkSession, root: str) -> DataFrame:
    """All-time revenue, units and order count over served orders with lines."""
    return sales.served_statistics(_m(spark, root))


def settled_sales_total_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue over all orders in a settled status."""
    return orders.settled_sales_total(_m(spark, root))


def approx_monthly_diners_report(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ordering accounts per month."""
    return sales.approx_monthly_diners(_m(spark, root))


def order_value_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    return sales.order_value_quantiles(_m(spark, root))


def sales_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the report range with totals and a settled flag, newest first."""
    return orders.sales_ledger(_m(spark, root), REPORT_START, REPORT_END)


def ledger_settled_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """The sales ledger's settled sales figure for the standard report range."""
    return orders.settled_sales(orders.sales_ledger(_m(spark, root), REPORT_START, REPORT_END))


def pending_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Number of orders awaiting the front desk, shown beside the pending list."""
    return orders.pending_count(_m(spark, root))


def filter_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled orders of the standard report range."""
    return orders.filter_orders(_m(spark, root), REPORT_START, REPORT_END, "cancelled")


# Orders ------------------------------------------------------------------

def order_headers_report(spark: SparkSession, root: str) -> DataFrame:
    """Every order's header with its table name."""
    return orders.order_headers(_m(spark, root))


def order_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Every order line of a menu item with name, category and subtotal."""
    return orders.order_lines(_m(spark, root))


def order_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Total value and units of every order, from its lines."""
    return orders.order_totals(_m(spark, root))


def order_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Every order with table name and total, newest first."""
    return orders.order_history(_m(spark, root))


def closed_order_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Served and cancelled orders with totals, newest first."""
    return orders.closed_order_history(_m(spark, root))


def table_order_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Each table's orders with totals."""
    return orders.table_order_history(_m(spark, root))


def user_order_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Each account's orders with table name and total."""
    return orders.user_order_history(_m(spark, root))


def account_order_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders of existing accounts with customer name and total."""
    return orders.account_order_history(_m(spark, root))


def order_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per order: header, lines and total."""
    return orders.order_documents(_m(spark, root))


def status_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """All-time number of orders in each occupying status."""
    return orders.status_counts(_m(spark, root))


def status_queue_report(spark: SparkSession, root: str) -> DataFrame:
    """Work queues per status with queue positions."""
    return orders.status_queue(_m(spark, root))


def pending_notifications_report(spark: SparkSession, root: str) -> DataFrame:
    """Every pending order with its table."""
    return orders.pending_notifications(_m(spark, root))


def kitchen_queue_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticket lines of every active account order."""
    return orders.kitchen_queue(_m(spark, root))


def recent_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recently created orders."""
    return orders.recent_orders(_m(spark, root), 10)


def recent_order_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest order ids with computed totals."""
    return orders.recent_order_totals(_m(spark, root))


def recent_account_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest orders of existing accounts."""
    return orders.recent_account_orders(_m(spark, root))


def reconcile_stored_totals_report(spark: SparkSession, root: str) -> DataFrame:
    """Guest orders whose stored total differs from their lines."""
    return orders.reconcile_stored_totals(_m(spark, root))


# Floor -------------------------------------------------------------------

def free_tables_report(spark: SparkSession, root: str) -> DataFrame:
    """Dining tables without an active order."""
    return floor.free_tables(_m(spark, root))


def busy_tables_report(spark: SparkSession, root: str) -> DataFrame:
    """Dining tables with at least one active order."""
    return floor.busy_tables(_m(spark, root))


def table_active_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Each table with each of its active orders, or one empty row."""
    return floor.table_active_orders(_m(spark, root))


def table_board_report(spark: SparkSession, root: str) -> DataFrame:
    """Each table with its current occupying order."""
    return floor.table_board(_m(spark, root))


def latest_table_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Each table's highest-id active order."""
    return floor.latest_table_order(_m(spark, root))


def table_recent_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Each table's twenty highest-id orders with totals."""
    return floor.table_recent_orders(_m(spark, root))


# Catalog -----------------------------------------------------------------

def available_items_report(spark: SparkSession, root: str) -> DataFrame:
    """Menu items currently offered to guests."""
    return catalog.available_items(_m(spark, root))


def menu_catalog_report(spark: SparkSession, root: str) -> DataFrame:
    """Menu listing with category names."""
    return catalog.menu_catalog(_m(spark, root))


def row_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each operational table."""
    return catalog.row_counts(_m(spark, root))


def order_history_range_report(spark: SparkSession, root: str) -> DataFrame:
    """Every order created in the report range, with table name and total, newest first."""
    return orders.order_history(_m(spark, root), REPORT_START, REPORT_END)


def table_order_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """What a guest at table 1 sees: that table's orders as nested documents, newest id first."""
    return orders.order_documents(_m(spark, root), table_id=1).orderBy(F.desc("id"))


def monthly_period_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month of the report range, oldest first."""
    return sales.period_sales(_m(spark, root), REPORT_START, REPORT_END, grain="month")


def served_statistics_range_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and order count over the served orders of the report range."""
    return sales.served_statistics(_m(spark, root), REPORT_START, REPORT_END)


def reconcile_payments_report(spark: SparkSession, root: str) -> DataFrame:
    """Every order that is underpaid, unpaid or overpaid."""
    return orders.reconcile_payments(_m(spark, root))
