"""Every job whose result SQL can state exactly equals its DuckDB query.

Runs at the smallest scale and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_rows
from starlog.plans import jobs
from starlog.plans import reference_sql as rs

CASES = {
    "clean_ratings": (jobs.clean_ratings, rs.CLEAN_RATINGS_SQL),
    "enrich_ratings": (jobs.enrich_ratings, rs.ENRICH_RATINGS_SQL),
    "rating_features": (jobs.rating_features, rs.RATING_FEATURES_SQL),
    "profile_ratings": (jobs.profile_ratings, rs.PROFILE_RATINGS_SQL),
    "count_missing": (jobs.count_missing, rs.COUNT_MISSING_SQL),
    "preview_ratings": (jobs.preview_ratings, rs.PREVIEW_RATINGS_SQL),
    "distinct_counts": (jobs.distinct_counts, rs.DISTINCT_COUNTS_SQL),
    "user_activity": (jobs.user_activity, rs.USER_ACTIVITY_SQL),
    "movie_activity": (jobs.movie_activity, rs.MOVIE_ACTIVITY_SQL),
    "genre_activity": (jobs.genre_activity, rs.GENRE_ACTIVITY_SQL),
    "genre_label_activity": (jobs.genre_label_activity, rs.GENRE_LABEL_ACTIVITY_SQL),
    "user_activity_hist": (jobs.user_activity_hist, rs.USER_ACTIVITY_HIST_SQL),
    "movie_activity_hist": (jobs.movie_activity_hist, rs.MOVIE_ACTIVITY_HIST_SQL),
    "genre_size_hist": (jobs.genre_size_hist, rs.GENRE_SIZE_HIST_SQL),
    "movie_mean_hist": (jobs.movie_mean_hist, rs.MOVIE_MEAN_HIST_SQL),
    "user_mean_hist": (jobs.user_mean_hist, rs.USER_MEAN_HIST_SQL),
    "genre_size_summary": (jobs.genre_size_summary, rs.GENRE_SIZE_SUMMARY_SQL),
    "genre_error_band": (jobs.genre_error_band, rs.GENRE_ERROR_BAND_SQL),
    "frequent_user_means": (jobs.frequent_user_means, rs.FREQUENT_USER_MEANS_SQL),
    "frequent_movie_means": (jobs.frequent_movie_means, rs.FREQUENT_MOVIE_MEANS_SQL),
    "weekly_trend": (jobs.weekly_trend, rs.WEEKLY_TREND_SQL),
    "rating_by_movie_age": (jobs.rating_by_movie_age, rs.RATING_BY_MOVIE_AGE_SQL),
    "rating_by_tenure": (jobs.rating_by_tenure, rs.RATING_BY_TENURE_SQL),
    "first_activity": (jobs.first_activity, rs.FIRST_ACTIVITY_SQL),
    "top_late_rated": (jobs.top_late_rated, rs.TOP_LATE_RATED_SQL),
    "age_tail_support": (jobs.age_tail_support, rs.AGE_TAIL_SUPPORT_SQL),
    "ingest_rating_lines": (jobs.ingest_rating_lines, rs.INGEST_RATING_LINES_SQL),
    "rating_line_rejects": (jobs.rating_line_rejects, rs.RATING_LINE_REJECTS_SQL),
    "ingest_movie_lines": (jobs.ingest_movie_lines, rs.INGEST_MOVIE_LINES_SQL),
    "movie_line_rejects": (jobs.movie_line_rejects, rs.MOVIE_LINE_REJECTS_SQL),
    "movie_titles": (jobs.movie_titles, rs.MOVIE_TITLES_SQL),
    "global_mean": (jobs.global_mean, rs.GLOBAL_MEAN_SQL),
    "residual_stats": (jobs.residual_stats, rs.RESIDUAL_STATS_SQL),
    "movie_effect": (jobs.movie_effect, rs.MOVIE_EFFECT_SQL),
    "shrunk_movie_effect": (jobs.shrunk_movie_effect, rs.SHRUNK_MOVIE_EFFECT_SQL),
    "user_effect": (jobs.user_effect, rs.USER_EFFECT_SQL),
    "shrunk_user_effect": (jobs.shrunk_user_effect, rs.SHRUNK_USER_EFFECT_SQL),
    "movie_age_effect": (jobs.movie_age_effect, rs.MOVIE_AGE_EFFECT_SQL),
    "trimmed_age_effect": (jobs.trimmed_age_effect, rs.TRIMMED_AGE_EFFECT_SQL),
    "tenure_effect": (jobs.tenure_effect, rs.TENURE_EFFECT_SQL),
    "second_user_effect": (jobs.second_user_effect, rs.SECOND_USER_EFFECT_SQL),
    "genre_effect": (jobs.genre_effect, rs.GENRE_EFFECT_SQL),
    "movie_effect_hist": (jobs.movie_effect_hist, rs.MOVIE_EFFECT_HIST_SQL),
    "extreme_movies": (jobs.extreme_movies, rs.EXTREME_MOVIES_SQL),
    "extreme_movies_shrunk": (jobs.extreme_movies_shrunk, rs.EXTREME_MOVIES_SHRUNK_SQL),
    "keep_known_rows": (jobs.keep_known_rows, rs.KEEP_KNOWN_ROWS_SQL),
    "cold_start_rows": (jobs.cold_start_rows, rs.COLD_START_ROWS_SQL),
    "repaired_train": (jobs.repaired_train, rs.REPAIRED_TRAIN_SQL),
}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir).toPandas(), duckdb_rows(data_dir, sql))
