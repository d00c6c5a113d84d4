"""Cohort, flow and length-of-stay analysis of custody records on Apache Spark."""

__version__ = "0.1.0"
