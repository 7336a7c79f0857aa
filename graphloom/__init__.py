"""graphloom: batch graph analytics on Spark DataFrames.

A graph is a pair of DataFrames: vertices keyed by a 64-bit ``id`` and
directed edges ``(src, dst[, weight])``.  Operators are plain functions over
DataFrames, planned by Catalyst; iterative algorithms (components, PageRank,
shortest paths, graph simulation) run as a loop of DataFrame rounds whose
state is saved to durable storage so a stopped job resumes where it left off.

Subpackages:

* ``graphloom.sources``   - typed table loaders, text line parsers, writers.
* ``graphloom.functions`` - Column expressions (integer parsing, labels).
* ``graphloom.operators`` - graph operators and algorithms.
* ``graphloom.plans``     - end-to-end jobs and the named queries.
* ``graphloom.streaming`` - Structured Streaming ingest and counts.
"""

__version__ = "0.1.0"
