"""Train and serve taxi trip duration models on Spark."""

__version__ = "0.2.0"
