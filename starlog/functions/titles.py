"""Release year parsed from a movie title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlog.functions._util import as_col

# The first run of exactly four digits enclosed in parentheses, e.g. "(1987)".
YEAR_IN_PARENS = r"\((\d{4})\)"


def release_year(title) -> Column:
    """Year in the first ``(dddd)`` of the title, else null.

    ``B (1984) (1956)`` gives 1984; ``C (12345)``, ``(1994-96)`` and a null
    title give null.
    """
    t = as_col(title)
    year = F.regexp_extract(t, YEAR_IN_PARENS, 1)
    return F.when(year != "", year.try_cast("int"))
