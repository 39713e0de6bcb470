"""ratecraft: rating analytics on Spark.

Loads user-item rating logs, builds enriched rating facts, draws reproducible
stratified holdouts, profiles popularity, distribution and trends, and fits,
tunes and scores additive rating predictors (mean plus item, user,
release-year and week effects). Every operator is a DataFrame transformation
that Spark plans, shuffles and runs on the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
