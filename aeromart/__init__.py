"""Aeromart: an airline booking data warehouse and analytics library built on Apache Spark."""

__version__ = "0.1.0"
