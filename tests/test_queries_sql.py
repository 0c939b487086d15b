"""Each report, check and merge job against the SQL that states its result.

Runs on the odd table set, which carries nulls, repeated deliveries,
corrections and repeated keys.
"""

from __future__ import annotations

import pytest

from courtside.plans import  reports
from tests.compare import assert_same

ORDERED = [
    (reports.distinct_seasons, reports.DISTINCT_SEASONS_SQL),
    (reports.league_ppg_trend, reports.LEAGUE_PPG_TREND_SQL),
    (reports.top_scorers, reports.TOP_SCORERS_SQL),
    (reports.team_standings, reports.TEAM_STANDINGS_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_matches_sql_in_order(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir, ordered=True)
