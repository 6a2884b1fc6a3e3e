"""Spark jobs that classify emergency messages by topic and analyze outbreak outcomes against local health measures."""

__version__ = "0.2.0"
