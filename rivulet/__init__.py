"""rivulet: keyed event-log analytics on Spark.

Every function takes and returns DataFrames, works on batch and (where stated)
streaming input, and leaves planning to Catalyst. Subpackages:

- ``sources``   read topic logs (batch or stream) and write topic folders
- ``functions`` column expressions: JSON decode/encode, text and time helpers
- ``operators`` record transforms, tables, aggregates, joins, windows, quality
- ``plans``     end-to-end jobs over the order, store, greeting and word logs
- ``streaming`` Structured Streaming runners and batch-id result tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
