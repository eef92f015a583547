"""Results do not depend on the session's time zone or ANSI setting."""

from __future__ import annotations

import os

import pytest

from orderdeck.operators import report_sql as S
from orderdeck.plans import reports as R
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (R.sales_summary_report, S.SALES_SUMMARY_SQL),
    (R.popular_items_report, S.POPULAR_ITEMS_SQL),
    (R.period_sales_report, S.PERIOD_SALES_SQL),
    (R.filter_orders_report, S.FILTER_ORDERS_SQL),
    (R.sales_ledger_report, S.SALES_LEDGER_SQL),
    (R.monthly_sales_report, S.MONTHLY_SALES_SQL),
    (R.status_queue_report, S.STATUS_QUEUE_SQL),
]


@pytest.mark.parametrize("zone,ansi", [("America/New_York", "true"), ("Asia/Kolkata", "false")])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_in_other_session_settings(spark, job, sql, zone, ansi):
    root = os.path.join(data_root(), "sf0.01")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert_same(job(spark, root), duck(root), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
