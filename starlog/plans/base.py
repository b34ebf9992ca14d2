"""Shared inputs of the jobs: the cleaned, enriched and featured rating log.

Each job reads a data folder holding ``ratings``, ``movies``,
``rating_lines`` and ``movie_lines`` as Parquet.  The derived tables are
built lazily and materialised only where a job reuses them many times.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starlog.operators.effects import key_totals
from starlog.operators.features import attach_aged_movies, attach_movies, first_activity, log_features, score_features, training_features
from starlog.session import cut_lineage, save_by_key, use_utc
from starlog.sources.clean import clean_ratings
from starlog.sources.lines import parse_rating_lines
from starlog.sources.tables import read_rating_lines, read_movies_table, read_ratings_table

#: What the model jobs read of a training row; titles are left behind once they gave the age.
TRAIN_COLUMNS = ("user_id", "movie_id", "rating", "ts", "genres", "item_age", "tenure")
# Ratings that a task reads of tables laid by user.
ROWS_PER_TASK = 1_000_000


def by_user_tasks(rows: DataFrame) -> int:
    """Tasks to lay a table of ratings in; with fewer than the shuffle has, a join would shuffle it again."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_PER_TASK + 1)


@dataclass
class RatingData:
    """Lazily built views of one data folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        use_utc(self.spark)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def ratings(self) -> DataFrame:
        """The rating log as stored."""
        return self._get("ratings", lambda: read_ratings_table(self.spark, self.folder))

    def movies(self) -> DataFrame:
        return self._get("movies", lambda: read_movies_table(self.spark, self.folder))

    def rating_lines(self) -> DataFrame:
        return self._get("rating_lines", lambda: read_rating_lines(self.spark, self.folder))

    def clean(self) -> DataFrame:
        """Valid ratings, each distinct row once."""
        return self._get("clean", lambda: clean_ratings(self.ratings()))

    def tasks(self) -> int:
        """Tasks that tables of about the log's size are laid in."""
        return self._get("tasks", lambda: by_user_tasks(self.ratings()))

    def by_user(self, rows: DataFrame) -> DataFrame:
        """Save rows of about the log's size laid by user, so that later sums and joins by user don't shuffle them."""
        return save_by_key(rows, "user_id", self.tasks())

    def saved_clean(self) -> DataFrame:
        """:meth:`clean`, saved by user for jobs that read it several times; from now on every view reads the saved rows."""
        if "saved_clean" not in self._cache:
            self._cache["clean"] = self._cache["saved_clean"] = self.by_user(self._laid_clean())
        return self._cache["saved_clean"]

    def _laid_clean(self) -> DataFrame:
        # Equal ratings have the same user, so they meet in the one shuffle that lays the rows.
        return clean_ratings(self.ratings().repartition(self.tasks(), "user_id"))

    def enriched(self) -> DataFrame:
        """Clean ratings with title and genres."""
        return self._get("enriched", lambda: attach_movies(self.clean(), self.movies()))

    def features(self) -> DataFrame:
        """Enriched ratings with time features."""
        return self._get("features", lambda: log_features(self.saved_clean(), self.movies()))

    def aged(self) -> DataFrame:
        """Enriched ratings with the movie's age at rating."""
        return self._get("aged", lambda: attach_aged_movies(self.clean(), self.movies()))

    def movie_totals(self) -> DataFrame:
        """Per movie: the sum and number of its clean ratings, saved once."""
        return self._get("movie_totals", lambda: cut_lineage(key_totals(self.clean())))

    def train(self) -> DataFrame:
        """The training rows of the model jobs: every rating with the features they read, saved once."""

        def build():
            clean = self._cache["saved_clean"] if "saved_clean" in self._cache else self._laid_clean()
            return self.by_user(training_features(clean, self.movies()).select(*TRAIN_COLUMNS))

        return self._get("train", build)

    def new_rows(self) -> DataFrame:
        """Valid lines of the new rating export, typed."""
        return self._get("new_rows", lambda: parse_rating_lines(self.rating_lines())[0])

    def new_features(self) -> DataFrame:
        """New rows with title, movie age and tenure against the training users."""

        def build():
            first = first_activity(self.train())
            return cut_lineage(score_features(self.new_rows(), self.movies(), first))

        return self._get("new_features", build)
