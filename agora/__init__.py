"""agora: analytics for question-and-answer forum data on Apache Spark.

The package loads forum dumps (posts, comments, users, badges), computes
activity statistics, builds the weighted "who comments on whose posts"
graph and runs graph, text and streaming jobs over it.  Every operator is a
function from DataFrames to a DataFrame, composed from built-in Spark SQL
operations so that Catalyst plans it and the cluster runs it.

Layout:
  functions/  column expressions (field decoding, text lengths, tag names)
  sources/    dump readers and the edge CSV sink
  operators/  DataFrame -> DataFrame analytics
  plans/      whole jobs that read, compute and write (ingest, export, merges)
  streaming/  Structured Streaming jobs
  jobs.py     one callable per named job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
