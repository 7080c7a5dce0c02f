"""Results that depend on time are the same in every session time zone."""

from __future__ import annotations

import pytest

from ledgerlake.plans import transactions
from tests.oracle import spark_rows


@pytest.mark.parametrize("job", ["late_arrivals_report", "daily_sale_volume", "sender_activity_summary"])
def test_same_result_under_another_time_zone(spark, data_root, job):
    found = []
    for zone in ("UTC", "America/Sao_Paulo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(sorted(map(repr, spark_rows(getattr(transactions, job)(spark, f"{data_root}/sf0.001")))))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
