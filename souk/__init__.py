"""souk: marketplace and messaging data jobs on Spark.

The package turns raw product feeds, banned-word list edits, searches, chat,
change-capture envelopes, a keyed message log and broker metrics into curated
tables.  Every job is a function from DataFrames to DataFrames, so the same
logic runs as a batch job or inside a Structured Streaming micro-batch.

Layout:
  functions/  column-level helpers (white space, word patterns, time parsing)
  sources/    readers for the raw tables, feed files, the log and the lake
  operators/  the data work: word lists, scanning, moderation, chat, catalogue,
              recommendations, change data, log maintenance, metrics
  plans/      named jobs that read a folder of tables and return a result
  streaming/  continuous versions of the jobs with checkpoints
"""

__version__ = "0.1.0"
