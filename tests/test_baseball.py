"""Baseball jobs against DuckDB oracles (an interval self-join for the trailing windows)."""

from __future__ import annotations

import pytest

from featurelab.plans import baseball as bb
from featurelab.plans import validation as va

from helpers import compare_with_sql

CASES = [
    (bb.batter_game_dates, bb.BATTER_GAME_DATES_SQL),
    (bb.lifetime_batting_average, bb.LIFETIME_BATTING_AVERAGE_SQL),
    (bb.annual_batting_average, bb.ANNUAL_BATTING_AVERAGE_SQL),
    (bb.rolling_batting_average, bb.ROLLING_BATTING_AVERAGE_SQL),
    (bb.daily_rolling_batting_average, bb.DAILY_ROLLING_BATTING_AVERAGE_SQL),
    (bb.batting_average_tables, bb.BATTING_AVERAGE_TABLES_SQL),
    (bb.single_game_rolling_export, bb.SINGLE_GAME_ROLLING_EXPORT_SQL),
    (bb.trailing_team_pitching_sums, bb.TRAILING_TEAM_PITCHING_SUMS_SQL),
    (bb.matchup_training_table, bb.MATCHUP_TRAINING_TABLE_SQL),
    (bb.game_outcome_labels, bb.GAME_OUTCOME_LABELS_SQL),
    (bb.boxscore_current_scores, bb.BOXSCORE_CURRENT_SCORES_SQL),
    (bb.pregame_matchup_features, bb.PREGAME_MATCHUP_FEATURES_SQL),
    (bb.lineup_form_features, bb.LINEUP_FORM_FEATURES_SQL),
    (bb.lookback_span_study, bb.LOOKBACK_SPAN_STUDY_SQL),
    (bb.rolling_batting_average_job, bb.ROLLING_BATTING_AVERAGE_SQL),
    (va.team_pitching_validation, va.TEAM_PITCHING_VALIDATION_SQL),
    (va.batter_counts_validation, va.BATTER_COUNTS_VALIDATION_SQL),
    (va.duplicate_key_report, va.DUPLICATE_KEY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_oracle(spark, job, sql, which, sf001, odd_dir):
    data_dir = sf001 if which == "sf0.001" else odd_dir
    compare_with_sql(job(spark, data_dir), data_dir, sql)
