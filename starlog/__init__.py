"""starlog: rating-log analytics on Spark.

Load and validate user-movie rating logs, profile and summarise them, derive
movie-age and user-tenure features, make reproducible stratified holdouts and
folds without cold-start rows, fit additive rating models with shrinkage and
LOESS smoothing, tune them by cross-validation and score them by RMSE.

Every operator is a function from DataFrames to DataFrames (or Columns) built
from Spark's own expressions, so the work is planned by Catalyst and spread
over the cluster.  The named jobs in :mod:`starlog.plans.jobs` compose them
over a folder of Parquet tables.
"""

__version__ = "0.1.0"
