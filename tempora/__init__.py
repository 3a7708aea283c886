"""tempora: temporal history analytics on Spark.

Turns versioned change logs into validity intervals, semester pieces and
daily snapshots, classifies each entity's status per day from rule tables,
and maintains the written results incrementally or from a stream.

Subpackages:
    sources    declared table schemas and checked readers
    functions  column expressions (UTC dates, study calendar, keys)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs over the six history tables
    streaming  Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
