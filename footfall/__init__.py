"""Spark pipelines that compute daily venue usage against capacity from gate events."""

__version__ = "0.1.0"
