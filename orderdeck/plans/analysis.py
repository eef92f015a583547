"""Planning jobs over a snapshot folder and its change logs, with their standard parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderdeck.operators import analysis
from orderdeck.session import materialize, shuffles_for, work_dir
from orderdeck.sources.tables import read_snapshot, scan_table

#: Last day whose orders the standard demand forecast may use.
FORECAST_AS_OF = dt.date(2024, 10, 31)


def account_retention_report(spark: SparkSession, root: str) -> DataFrame:
    """Account holders who order again in later months, and what they spend."""
    return analysis.account_retention(read_snapshot(spark, root))


def service_times_report(spark: SparkSession, root: str) -> DataFrame:
    """Waiting times of orders by step and hour of day."""
    stage = lambda df: materialize(df, work_dir(spark, "service_times"))
    m = read_snapshot(spark, root)
    with shuffles_for(m.dine_orders):
        return stage(analysis.service_times(m, scan_table(spark, root, "status_commands"), stage=stage))


def audit_line_prices_report(spark: SparkSession, root: str) -> DataFrame:
    """Order lines charged at another price than the menu's at that time."""
    return analysis.audit_line_prices(read_snapshot(spark, root), scan_table(spark, root, "menu_feed"))


def table_occupancy_report(spark: SparkSession, root: str) -> DataFrame:
    """Tables in use at once in every hour."""
    return analysis.table_occupancy(read_snapshot(spark, root))


def cart_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Visits that lead to a cart and to a checkout, per day and channel."""
    return analysis.cart_funnel(scan_table(spark, root, "cart_events"))


def find_set_meals_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of three or more items that guests often order together."""
    stage = lambda df: materialize(df, work_dir(spark, "find_set_meals"))
    return analysis.find_set_meals(read_snapshot(spark, root), stage=stage)


def forecast_item_demand_report(spark: SparkSession, root: str) -> DataFrame:
    """Units that each menu item will sell on each day of the next four weeks."""
    return analysis.forecast_item_demand(read_snapshot(spark, root), FORECAST_AS_OF)
