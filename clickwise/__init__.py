"""clickwise: click-log feature engineering and propensity scoring on Spark.

The package turns user profiles, a raw click log, labels and a roster of users
to score into one row of behavioural features per user, then trains,
cross-validates and evaluates boosted-tree models and scores the roster, all as
Spark DataFrame and MLlib jobs.

Layout:

* ``sources``    reading and writing the six raw inputs and derived tables
* ``functions``  column expressions (path and time parsing)
* ``operators``  DataFrame -> DataFrame building blocks (features, splits, metrics, models)
* ``plans``      end-to-end jobs that read a data folder and return a result
* ``streaming``  Structured Streaming versions of the log jobs
"""

__version__ = "0.1.0"
