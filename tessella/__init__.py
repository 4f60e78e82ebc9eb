"""tessella: analytics over sparse cell tables, text, locations, graphs and ratings on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``    readers and writers: post feeds, delimited text, versioned tables
* ``functions``  Column expressions: term extraction, Z-order keys, number checks
* ``operators``  cell-table, search, geo, relational, graph and model operators
* ``streaming``  Structured Streaming jobs that keep results current
* ``plans``      named end-to-end jobs over a folder of Parquet tables
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
