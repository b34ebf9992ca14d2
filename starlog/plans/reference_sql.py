"""Reference SQL for the jobs whose results SQL can state exactly.

Each constant is a DuckDB query over views named ``ratings``, ``movies``,
``rating_lines`` and ``movie_lines``, computing the same rows as the job of
the same name in :mod:`starlog.plans.jobs`.  The tests run both and compare.
Shared steps are written once as common table expressions.
"""

from __future__ import annotations

# Valid rows of the log, each distinct row once.
CLEAN_CTE = """
clean AS (
  SELECT DISTINCT user_id, movie_id, rating, ts
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND ts BETWEEN 1 AND 9999999999
)"""

ENRICHED_CTE = CLEAN_CTE + """,
enriched AS (
  SELECT c.user_id, c.movie_id, c.rating, c.ts, m.title, m.genres
  FROM clean c LEFT JOIN movies m ON c.movie_id = m.movie_id
)"""

FEATURES_CTE = ENRICHED_CTE + """,
firsts AS (
  SELECT user_id, min(ts) AS first_ts FROM enriched GROUP BY user_id
),
features AS (
  SELECT e.*,
         make_timestamp(e.ts * 1000000) AS rated_at,
         TRY_CAST(NULLIF(regexp_extract(e.title, '\\((\\d{4})\\)', 1), '') AS INTEGER) AS release_year,
         CAST(year(make_timestamp(e.ts * 1000000))
              - TRY_CAST(NULLIF(regexp_extract(e.title, '\\((\\d{4})\\)', 1), '') AS INTEGER) AS INTEGER) AS item_age,
         make_timestamp(f.first_ts * 1000000) AS first_rated_at,
         CAST(year(make_timestamp(f.first_ts * 1000000)) AS INTEGER) AS first_year,
         CAST(ceil((12 * (year(make_timestamp(e.ts * 1000000)) - year(make_timestamp(f.first_ts * 1000000)))
                    + month(make_timestamp(e.ts * 1000000)) - month(make_timestamp(f.first_ts * 1000000))) / 12.0)
              AS INTEGER) AS tenure
  FROM enriched e JOIN firsts f ON e.user_id = f.user_id
)"""

MU_CTE = FEATURES_CTE + """,
mu AS (SELECT avg(rating) AS mu FROM features)"""

# Movie, user, age and tenure effects with the penalty 2.2, in fitting order.
EFFECTS_CTE = MU_CTE + """,
movie_stats AS (
  SELECT movie_id, sum(rating) - count(*) * (SELECT mu FROM mu) AS sum_resid, count(*) AS n
  FROM features GROUP BY movie_id
),
movie_raw AS (SELECT movie_id, avg(rating) - (SELECT mu FROM mu) AS b_item, count(*) AS n FROM features GROUP BY movie_id),
movie_shrunk AS (SELECT movie_id, sum_resid / (n + 2.2) AS b_item, n FROM movie_stats),
user_raw AS (
  SELECT f.user_id, avg(f.rating - (SELECT mu FROM mu) - m.b_item) AS b_user, count(*) AS n
  FROM features f LEFT JOIN movie_raw m ON f.movie_id = m.movie_id GROUP BY f.user_id
),
age_eff AS (
  SELECT f.item_age, avg(f.rating - (SELECT mu FROM mu) - m.b_item - u.b_user) AS b_age, count(*) AS n
  FROM features f
  LEFT JOIN movie_shrunk m ON f.movie_id = m.movie_id
  LEFT JOIN user_raw u ON f.user_id = u.user_id
  GROUP BY f.item_age
),
resid4 AS (
  SELECT f.*, f.rating - (SELECT mu FROM mu) - m.b_item - u.b_user - a.b_age AS r4
  FROM features f
  LEFT JOIN movie_shrunk m ON f.movie_id = m.movie_id
  LEFT JOIN user_raw u ON f.user_id = u.user_id
  LEFT JOIN age_eff a ON f.item_age IS NOT DISTINCT FROM a.item_age
),
tenure_eff AS (
  SELECT tenure, avg(r4) AS b_tenure, count(*) AS n FROM resid4 GROUP BY tenure
),
resid5 AS (
  SELECT r.*, r.r4 - t.b_tenure AS r5
  FROM resid4 r LEFT JOIN tenure_eff t ON r.tenure IS NOT DISTINCT FROM t.tenure
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body.strip()}\n"


CLEAN_RATINGS_SQL = _with(CLEAN_CTE, "SELECT user_id, movie_id, rating, ts FROM clean")

ENRICH_RATINGS_SQL = _with(ENRICHED_CTE, "SELECT * FROM enriched")

RATING_FEATURES_SQL = _with(
    FEATURES_CTE,
    """SELECT user_id, movie_id, rating, ts, title, genres, rated_at, release_year, item_age,
              first_rated_at, first_year, tenure FROM features""",
)

PROFILE_RATINGS_SQL = """
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type, n.n_rows
FROM (VALUES (1, 'user_id', 'bigint'), (2, 'movie_id', 'bigint'), (3, 'rating', 'double'), (4, 'ts', 'bigint'))
     AS c(position, column_name, data_type)
CROSS JOIN (SELECT count(*) AS n_rows FROM ratings) n
"""

COUNT_MISSING_SQL = """
SELECT CAST(sum(
         (r.user_id IS NULL)::INT + (r.movie_id IS NULL)::INT
         + (r.rating IS NULL OR isnan(r.rating))::INT + (r.ts IS NULL)::INT
         + (m.title IS NULL)::INT + (m.genres IS NULL)::INT) AS BIGINT) AS n_missing,
       count(*) AS n_rows
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
"""

PREVIEW_RATINGS_SQL = _with(
    ENRICHED_CTE, "SELECT * FROM enriched ORDER BY user_id, movie_id, ts, rating LIMIT 6"
)

DISTINCT_COUNTS_SQL = _with(
    ENRICHED_CTE,
    """SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
              CAST(count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_genres
       FROM enriched""",
)

USER_ACTIVITY_SQL = _with(CLEAN_CTE, "SELECT user_id, count(*) AS n FROM clean GROUP BY user_id")
MOVIE_ACTIVITY_SQL = _with(CLEAN_CTE, "SELECT movie_id, count(*) AS n FROM clean GROUP BY movie_id")
GENRE_ACTIVITY_SQL = _with(ENRICHED_CTE, "SELECT genres, count(*) AS n FROM enriched GROUP BY genres")


def _width_hist(values_cte: str, lo: float, hi: float, w: str) -> str:
    return f"""
, kept AS (SELECT CAST(x AS DOUBLE) AS x FROM vals WHERE x IS NOT NULL AND x BETWEEN {lo} AND {hi})
SELECT CAST(ceil(x / ({w}) - 0.5) AS BIGINT) AS bin,
       CAST(ceil(x / ({w}) - 0.5) AS BIGINT) * ({w}) AS center,
       count(*) AS n
FROM kept GROUP BY 1
"""


USER_ACTIVITY_HIST_SQL = (
    "WITH " + CLEAN_CTE.strip() + ", vals AS (SELECT count(*) AS x FROM clean GROUP BY user_id)"
    + _width_hist("", 0, 1250, "25.0")
)
MOVIE_ACTIVITY_HIST_SQL = (
    "WITH " + CLEAN_CTE.strip() + ", vals AS (SELECT count(*) AS x FROM clean GROUP BY movie_id)"
    + _width_hist("", 0, 5000, "50.0")
)
GENRE_SIZE_HIST_SQL = (
    "WITH " + ENRICHED_CTE.strip() + ", vals AS (SELECT count(*) AS x FROM enriched GROUP BY genres)"
    + _width_hist("", -1000, 50000, "51000.0 / 99")
)


def _range_hist(bins: int, gate: int | None = None) -> str:
    gate_sql = f"WHERE (SELECT count(*) FROM vals) >= {gate}" if gate else ""
    return f"""
, kept AS (SELECT CAST(x AS DOUBLE) AS x FROM vals {gate_sql}),
  w AS (SELECT CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / {bins - 1} ELSE 0.1 END AS w FROM kept)
SELECT CAST(ceil(x / (SELECT w FROM w) - 0.5) AS BIGINT) AS bin,
       CAST(ceil(x / (SELECT w FROM w) - 0.5) AS BIGINT) * (SELECT w FROM w) AS center,
       count(*) AS n
FROM kept WHERE x IS NOT NULL GROUP BY 1
"""


MOVIE_MEAN_HIST_SQL = (
    "WITH " + CLEAN_CTE.strip() + ", vals AS (SELECT avg(rating) AS x FROM clean GROUP BY movie_id)"
    + _range_hist(30, 100)
)
USER_MEAN_HIST_SQL = (
    "WITH " + CLEAN_CTE.strip() + ", vals AS (SELECT avg(rating) AS x FROM clean GROUP BY user_id)"
    + _range_hist(30, 100)
)

GENRE_SIZE_SUMMARY_SQL = _with(
    ENRICHED_CTE + ", sizes AS (SELECT count(*) AS n FROM enriched GROUP BY genres)",
    """SELECT avg(n) AS mean_n, CAST(median(n) AS DOUBLE) AS median_n,
              CAST(min(n) AS BIGINT) AS min_n, CAST(max(n) AS BIGINT) AS max_n FROM sizes""",
)

GENRE_ERROR_BAND_SQL = _with(
    ENRICHED_CTE
    + """, g AS (
  SELECT genres, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS se
  FROM enriched GROUP BY genres HAVING count(*) >= 1000)""",
    """SELECT genres, n, mean_rating, se, mean_rating - 2 * se AS lower, mean_rating + 2 * se AS upper,
              CAST(row_number() OVER (ORDER BY mean_rating ASC, genres ASC NULLS FIRST) AS INTEGER) AS rank
       FROM g""",
)

FREQUENT_USER_MEANS_SQL = _with(
    CLEAN_CTE,
    "SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM clean GROUP BY user_id HAVING count(*) > 100",
)
FREQUENT_MOVIE_MEANS_SQL = _with(
    CLEAN_CTE,
    "SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM clean GROUP BY movie_id HAVING count(*) > 100",
)

WEEKLY_TREND_SQL = _with(
    CLEAN_CTE,
    """SELECT make_timestamp((CAST(floor((ts + 43200) / 604800) AS BIGINT) * 604800 + 259200) * 1000000) AS week,
              count(*) AS n, avg(rating) AS mean_rating
       FROM clean GROUP BY 1""",
)

RATING_BY_MOVIE_AGE_SQL = _with(
    FEATURES_CTE, "SELECT item_age, count(*) AS n, avg(rating) AS mean_rating FROM features GROUP BY item_age"
)

RATING_BY_TENURE_SQL = _with(
    FEATURES_CTE,
    """SELECT tenure, count(*) AS n, avg(rating) AS mean_rating FROM features
       WHERE tenure BETWEEN 0 AND 10 GROUP BY tenure""",
)

FIRST_ACTIVITY_SQL = _with(
    ENRICHED_CTE,
    """SELECT user_id, make_timestamp(min(ts) * 1000000) AS first_rated_at,
              CAST(year(make_timestamp(min(ts) * 1000000)) AS INTEGER) AS first_year
       FROM enriched GROUP BY user_id""",
)

TOP_LATE_RATED_SQL = _with(
    FEATURES_CTE
    + """, g AS (SELECT movie_id, title, item_age, count(*) AS n FROM features
              WHERE item_age > 25 GROUP BY movie_id, title, item_age)""",
    """SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id, item_age) AS INTEGER) AS pos,
              movie_id, title, item_age, n
       FROM g ORDER BY n DESC, movie_id, item_age LIMIT 20""",
)

AGE_TAIL_SUPPORT_SQL = _with(
    FEATURES_CTE,
    """SELECT item_age, count(*) AS n FROM features WHERE item_age IS NOT NULL
       GROUP BY item_age ORDER BY item_age DESC LIMIT 20""",
)

# Rating export: strip blanks, tabs, CR and LF; four '::' fields.
RATING_LINES_CTE = """
stripped AS (
  SELECT line_no, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS body FROM rating_lines
),
fields AS (
  SELECT line_no, line, body, string_split(body, '::') AS f FROM stripped
),
typed AS (
  SELECT line_no, line, body, f,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END
           AS rating,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
  FROM fields
),
judged AS (
  SELECT *, CASE
      WHEN body = '' THEN 'empty'
      WHEN len(f) <> 4 THEN 'field_count'
      WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'bad_number'
      WHEN NOT (rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND ts BETWEEN 1 AND 9999999999)
        THEN 'out_of_range'
    END AS reason
  FROM typed
),
new_rows AS (
  SELECT line_no, user_id, movie_id, rating, ts FROM judged WHERE reason IS NULL
)"""

INGEST_RATING_LINES_SQL = _with(RATING_LINES_CTE, "SELECT * FROM new_rows")
RATING_LINE_REJECTS_SQL = _with(
    RATING_LINES_CTE, "SELECT line_no, line, reason FROM judged WHERE reason IS NOT NULL"
)

# Catalogue export: drop one trailing CR, cut at the first two '::'.
MOVIE_LINES_CTE = """
body AS (
  SELECT line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS b
  FROM movie_lines
),
cut1 AS (
  SELECT *, strpos(b, '::') AS p1 FROM body
),
cut2 AS (
  SELECT line_no, line, b,
         CASE WHEN p1 = 0 THEN b ELSE substr(b, 1, p1 - 1) END AS id_text,
         CASE WHEN p1 = 0 THEN NULL ELSE substr(b, p1 + 2) END AS rest
  FROM cut1
),
parsed AS (
  SELECT line_no, line, b, id_text,
         CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest
              ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN ''
              ELSE substr(rest, strpos(rest, '::') + 2) END AS genres,
         CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS movie_id
  FROM cut2
)"""

INGEST_MOVIE_LINES_SQL = _with(
    MOVIE_LINES_CTE,
    "SELECT line_no, movie_id, title, genres FROM parsed WHERE b <> '' AND movie_id IS NOT NULL",
)
MOVIE_LINE_REJECTS_SQL = _with(
    MOVIE_LINES_CTE,
    """SELECT line_no, line, CASE WHEN b = '' THEN 'empty' ELSE 'bad_id' END AS reason
       FROM parsed WHERE b = '' OR movie_id IS NULL""",
)

MOVIE_TITLES_SQL = _with(
    CLEAN_CTE,
    """SELECT r.movie_id, m.title FROM (SELECT DISTINCT movie_id FROM clean) r
       LEFT JOIN movies m ON r.movie_id = m.movie_id""",
)

GLOBAL_MEAN_SQL = _with(FEATURES_CTE, "SELECT avg(rating) AS mu, count(*) AS n FROM features")

RESIDUAL_STATS_SQL = _with(EFFECTS_CTE, "SELECT movie_id, sum_resid, n FROM movie_stats")
MOVIE_EFFECT_SQL = _with(EFFECTS_CTE, "SELECT movie_id, b_item, n FROM movie_raw")
SHRUNK_MOVIE_EFFECT_SQL = _with(EFFECTS_CTE, "SELECT movie_id, b_item, n FROM movie_shrunk")
USER_EFFECT_SQL = _with(EFFECTS_CTE, "SELECT user_id, b_user, n FROM user_raw")
SHRUNK_USER_EFFECT_SQL = _with(
    EFFECTS_CTE,
    """SELECT f.user_id, sum(f.rating - (SELECT mu FROM mu) - m.b_item) / (count(*) + 2.2) AS b_user,
              count(*) AS n
       FROM features f LEFT JOIN movie_shrunk m ON f.movie_id = m.movie_id GROUP BY f.user_id""",
)
MOVIE_AGE_EFFECT_SQL = _with(EFFECTS_CTE, "SELECT item_age, b_age, n FROM age_eff")
TRIMMED_AGE_EFFECT_SQL = _with(
    EFFECTS_CTE, "SELECT item_age, b_age, n FROM age_eff WHERE item_age IS NOT NULL AND item_age < 87"
)
TENURE_EFFECT_SQL = _with(EFFECTS_CTE, "SELECT tenure, b_tenure, n FROM tenure_eff")
SECOND_USER_EFFECT_SQL = _with(
    EFFECTS_CTE, "SELECT user_id, avg(r5) AS b_last, count(*) AS n FROM resid5 GROUP BY user_id"
)
GENRE_EFFECT_SQL = _with(
    EFFECTS_CTE, "SELECT genres, avg(r5) AS b_genre, count(*) AS n FROM resid5 GROUP BY genres"
)

MOVIE_EFFECT_HIST_SQL = (
    "WITH " + EFFECTS_CTE.strip() + ", vals AS (SELECT b_item AS x FROM movie_raw)" + _range_hist(10)
)


def _extremes(effect: str) -> str:
    return _with(
        EFFECTS_CTE
        + f""", ranked AS (
  SELECT 'best' AS side, CAST(row_number() OVER (ORDER BY b_item DESC, movie_id) AS INTEGER) AS pos,
         movie_id, b_item, n FROM {effect}
  UNION ALL
  SELECT 'worst', CAST(row_number() OVER (ORDER BY b_item ASC, movie_id) AS INTEGER), movie_id, b_item, n
  FROM {effect})""",
        """SELECT r.side, r.pos, r.movie_id, m.title, r.b_item, r.n
           FROM ranked r LEFT JOIN movies m ON r.movie_id = m.movie_id WHERE r.pos <= 10""",
    )


EXTREME_MOVIES_SQL = _extremes("movie_raw")
EXTREME_MOVIES_SHRUNK_SQL = _extremes("movie_shrunk")

KNOWN_CTE = CLEAN_CTE + "," + RATING_LINES_CTE + """,
kept AS (
  SELECT * FROM new_rows
  WHERE movie_id IN (SELECT movie_id FROM clean) AND user_id IN (SELECT user_id FROM clean)
),
cold AS (
  SELECT * FROM new_rows h WHERE NOT EXISTS (
    SELECT 1 FROM kept k
    WHERE k.user_id IS NOT DISTINCT FROM h.user_id AND k.movie_id IS NOT DISTINCT FROM h.movie_id
      AND k.rating IS NOT DISTINCT FROM h.rating AND k.ts IS NOT DISTINCT FROM h.ts)
)"""

KEEP_KNOWN_ROWS_SQL = _with(KNOWN_CTE, "SELECT line_no, user_id, movie_id, rating, ts FROM kept")
COLD_START_ROWS_SQL = _with(KNOWN_CTE, "SELECT line_no, user_id, movie_id, rating, ts FROM cold")
REPAIRED_TRAIN_SQL = _with(
    KNOWN_CTE,
    """SELECT user_id, movie_id, rating, ts, 'log' AS source FROM clean
       UNION ALL
       SELECT user_id, movie_id, rating, ts, 'returned' AS source FROM cold""",
)

GENRE_LABEL_ACTIVITY_SQL = _with(
    CLEAN_CTE + """,
per_movie AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM clean GROUP BY movie_id),
labelled AS (
  SELECT p.n, p.total,
         list_distinct(list_filter(list_transform(string_split(m.genres, '|'), lambda x: lower(trim(x))),
                                   lambda x: x <> '')) AS labels
  FROM per_movie p LEFT JOIN movies m ON p.movie_id = m.movie_id
),
split AS (
  SELECT n, total, unnest(CASE WHEN len(labels) > 0 THEN labels ELSE [NULL::VARCHAR] END) AS genre
  FROM labelled
)""",
    """SELECT genre, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_movies, sum(total) / sum(n) AS mean_rating
       FROM split GROUP BY genre""",
)
