"""Results do not depend on the session time zone: broker instants are read
as UTC wall-clock time and business times are naive."""

from __future__ import annotations

import datetime as dt

import pytest

from txaudit.plans import feed, regulatory

AS_OF = dt.datetime(2024, 10, 1, 12, 0)


@pytest.mark.parametrize("job", [feed.late_arrivals, feed.quarantine_summary,
                                 regulatory.all_period_stats, regulatory.period_alerts])
def test_same_result_in_any_session_zone(spark, sf01, job):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = job(spark, sf01).collect()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = job(spark, sf01).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert sorted(map(tuple, utc)) == sorted(map(tuple, far))
