"""Single genre labels of a pipe-joined genres string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlog.functions._util import as_col

# Genre combinations join their labels with this character.
LABEL_SEPARATOR = r"\|"


def genre_labels(genres) -> Column:
    """The distinct labels of a genres string, trimmed and lower-cased.

    ``Comedy | comedy|Drama`` gives ``[comedy, drama]``.  Empty pieces are
    dropped, so ``Drama|`` gives ``[drama]`` and ``""`` gives ``[]``; a null
    string gives null.
    """
    pieces = F.transform(F.split(as_col(genres), LABEL_SEPARATOR), lambda p: F.lower(F.trim(p)))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))
