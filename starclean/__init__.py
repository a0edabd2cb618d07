"""Cleans and maintains a star-schema warehouse of gold-price quotes on Apache Spark."""

__version__ = "0.2.0"
