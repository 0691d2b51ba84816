"""Campaign credit against a DuckDB statement and hand-made paths."""

from __future__ import annotations

import datetime as dt

import pytest

from bramble.plans import attribution
from tests.oracle import assert_matches


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where):
    folder = request.getfixturevalue(where)
    assert_matches(attribution.campaign_attribution(spark, folder), attribution.CAMPAIGN_ATTRIBUTION_SQL, folder)


def test_hand_made_paths(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    epoch = int(dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc).timestamp())
    # made-up sessions: ties in time, a corrected one, one after the engagement, and a user who never engages
    sessions = spark.createDataFrame(
        [("u", 1, day[1], 7, day[1]), ("u", 2, day[1], 8, day[1]), ("u", 3, day[3], None, day[3]), ("u", 4, day[3], 8, day[3]),
         ("u", 5, day[6], 9, day[6]), ("v", 1, day[2], 9, day[2]), ("v", 1, day[2], 7, day[4]), ("w", 1, day[0], 9, day[0])],
        "user_id string, session_number int, session_start_date timestamp_ntz, campaign_id int, received_at timestamp_ntz")
    engagements = spark.createDataFrame([("u", epoch), ("u", epoch + 9), ("v", epoch), ("x", epoch)],
                                        "user_id string, engagement_unix_timestamp long")
    got = {r.campaign_id: tuple(r)[1:] for r in attribution.campaign_credit(sessions, engagements).collect()}
    assert got == {7: (2, 2, 1, 1.25), 8: (2, 0, 0, 0.5), None: (1, 0, 1, 0.25), 9: (2, 0, 0, 0.0)}
