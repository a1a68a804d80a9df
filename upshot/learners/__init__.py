"""Treatment-effect learners as ``pyspark.ml`` estimators.

Each estimator's ``fit(df)`` returns a model whose ``transform(df)`` appends ``tau``, the
estimated effect of treatment on the outcome for every row. Base learners are MLlib
boosted trees, random forests and logistic regression, so training is distributed; the
models are narrow projections when scoring, and work on streaming frames too.
"""

__all__ = [
           ]
