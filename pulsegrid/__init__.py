"""Prepare and analyse wearable-sensor data from a research cohort on Apache Spark."""

__version__ = "0.1.0"
