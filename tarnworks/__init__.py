"""Spark jobs that load and validate a data lake and build film, sales and pipeline run reports."""

__version__ = "0.1.0"
