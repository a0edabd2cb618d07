"""Exceptions raised or handled by the jobs."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions raised by a failed Spark action.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class RowCountMismatchError(RuntimeError):
    """Raised when a result does not have the expected row count."""


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns do not match the target table's schema."""
