"""glycoflow: a Spark-native health-survey classification workflow.

The library takes raw survey rows to an evaluated binary classifier as
DataFrame jobs: profiling, outlier capping, quantile binning, encoding,
scaling, exact seeded splits, data-parallel training of a small
feed-forward network, table scoring and evaluation metrics, plus
training-run log analytics and Structured Streaming jobs.
"""

__all__ = ["config"]
