"""Column expressions: times, titles, genre labels and field validity.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from starlog.functions.genres import genre_labels
from starlog.functions.time import (
    calendar_months,
    item_age,
    nearest_week,
    rated_at,
    rating_date,
    tenure_years,
)
from starlog.functions.titles import release_year
from starlog.functions.validity import (
    VALID_SCORES,
    is_decimal_text,
    is_integer_text,
    is_valid_score,
    is_valid_ts,
    to_long,
)

__all__ = [
    "VALID_SCORES",
    "calendar_months",
    "genre_labels",
    "is_decimal_text",
    "is_integer_text",
    "is_valid_score",
    "is_valid_ts",
    "item_age",
    "nearest_week",
    "rated_at",
    "rating_date",
    "release_year",
    "tenure_years",
    "to_long",
]
