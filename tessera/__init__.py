"""tessera: applied data-science jobs expressed as Spark DataFrame plans.

Subpackages
-----------
sources     readers for Parquet tables, CSV/JSON files and stored payloads
functions   column-expression helpers (dates, distributions, text tokens)
operators   reusable DataFrame -> DataFrame building blocks
plans       end-to-end jobs that read named tables from a data folder
streaming   Structured Streaming versions of the event-log jobs
"""

__all__ = ["session"]
