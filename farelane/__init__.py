"""farelane: a Spark-native taxi-fare feature, training and scoring library.

Raw trip records become keyed feature tables, point-in-time training sets,
boosted-tree fare models, tracked runs, registered model versions and scored
prediction tables. Every step is a Spark DataFrame job, so the data stays
distributed from the landing files to the predictions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
