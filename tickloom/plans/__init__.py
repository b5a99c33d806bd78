"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that run a job use a fresh store in the shared directory. Each module has a companion ``<module>_sql``
with equivalent DuckDB SQL; the tests compare their results.
"""

from datetime import date

# Default trading day for the predefined queries.
RUN_DATE = date(2024, 3, 27)
