"""eventkeel: keyed customer-event jobs on Spark DataFrames, SQL and Structured Streaming.

The package migrates relational tables into wide keyed tables, re-keys and upserts them,
profiles and summarises tables, counts words in files and streams, and ingests JSON event
streams into detail and per-batch count tables.

Layout:
  sources/    readers and writers for Parquet tables, text files, JDBC, topics and line streams
  functions/  column functions: tokenizing, UUIDs, JSON event decoding and encoding, clocks
  operators/  DataFrame operators: keyed tables, filters, joins, aggregates, ordering
  streaming/  Structured Streaming jobs built from the same operators
  plans/      end-to-end jobs that read a folder of tables and return a DataFrame
"""

__version__ = "0.1.0"
