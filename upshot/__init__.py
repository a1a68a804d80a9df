"""upshot: uplift analytics for randomized marketing tests on Spark.

The library cleans raw exposure records, checks that an experiment was randomized
soundly, splits and transforms it reproducibly, estimates per-unit treatment effects
with S-, T- and X-learners and an honest causal forest, compares scores by Qini curve
and AUUC, and chooses whom to treat under a budget.

Everything is expressed as DataFrame plans and ``pyspark.ml`` estimators, so the work is
partitioned and shuffled by Spark and grows with the cluster.
"""

__version__ = "0.1.0"
