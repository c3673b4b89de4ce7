"""Text search and recommendations against brute force in SQL, and odd rows."""

import pytest

from pyspark.sql import functions as F
from vitrine.operators.visits import visits


def test_visits_join_across_midnight_and_end_after_the_pause(spark):
    times = ["2026-09-01 23:50:00", "2026-09-02 00:20:00", "2026-09-02 00:50:00.000001", "2026-09-02 00:50:00.000001"]
    rows = [(i, t, 1, None if i == 0 else "x") for i, t in enumerate(times)] + [(9, times[0], None, "x")]
    events = spark.createDataFrame(rows, "event_id long, happened_at string, user_id long, listing_id string")
    found = visits(events.withColumn("happened_at", F.to_timestamp("happened_at"))).orderBy("started_at").collect()
    assert [(r.interactions, r.listings) for r in found] == [(2, 1), (2, 1)]
