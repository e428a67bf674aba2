"""The reports agree with their reference SQL on the standard tables."""

import pytest

from frames import assert_same, duck
from ladderlake import runs
from ladderlake.plans import reports_sql as q

CASES = [
    (runs.match_coverage, q.MATCH_COVERAGE_SQL),
    (runs.roster_churn, q.ROSTER_CHURN_SQL),
    (runs.ladder_progress, q.LADDER_PROGRESS_SQL),
    (runs.identity_renames, q.RENAMES_SQL),
    (runs.early_game_trend, q.EARLY_GAMES_SQL),
    (runs.champion_lane_matrix, q.CHAMPION_LANES_SQL),
    (runs.champion_matchups, q.CHAMPION_MATCHUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, scale_dir, job, sql):
    assert_same(job(spark, scale_dir), duck(scale_dir), sql)
