"""Statistical and machine learning models, fitted on counts or sums aggregated in Spark."""
