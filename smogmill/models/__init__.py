"""Models trained on hourly station data. Spark jobs compute the features and MLlib fits the models."""
