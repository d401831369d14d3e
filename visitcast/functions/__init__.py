"""Spark SQL expression builders. These never read data or trigger a Spark job."""
