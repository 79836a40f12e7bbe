"""Network and security telemetry analytics on PySpark.

``functions`` holds column expressions, ``operators`` holds DataFrame transformations, ``sources`` reads and
writes tables, ``jobs`` and ``streaming`` combine the three into restartable pipelines, and ``plans`` provides
predefined queries over a directory of telemetry tables.
"""

__version__ = "0.1.0"
