"""Built-in queries. Each takes a SparkSession and a directory of telemetry tables and returns a DataFrame.

Queries that run a full job write to a new directory under ``spark.checkpoint.dir`` and return the job's output.
"""

from datetime import UTC, datetime

# Default as-of timestamp for queries that depend on the current time.
AS_OF = datetime(2025, 3, 10, 1, 0, tzinfo=UTC)
