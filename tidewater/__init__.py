"""Incremental batch analytics on Spark tables.

The package is organised by role:

* ``functions`` - column expressions (date parsing, JSON lookups, text keys).
* ``sources`` - reading source tables, JSON documents and partitioned folders.
* ``sinks`` - table writes: create, append, partition overwrite, predicate
  overwrite, keyed upsert and the write history.
* ``operators`` - DataFrame-to-DataFrame transforms (stamping, run-date and
  lookback filters, totals, latest-row deduplication, date spines, sketches).
* ``plans`` - complete jobs and reports built from the pieces above; every
  job takes a SparkSession and the folder holding the source tables.
* ``streaming`` - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
