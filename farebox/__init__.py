"""farebox: batch analytics for taxi and for-hire trip records on Apache Spark.

The package reads monthly trip-record tables whose layouts drift over the years,
normalises them, profiles their completeness, and builds daily, weekday and
yearly demand reports. It also turns stored copies of the data portal's listing
page into a manifest of data files to download.

Layout:

- ``farebox.functions``: column expressions (day keys, weekday labels, path
  segments) and the small per-page HTML helper.
- ``farebox.sources``: readers for trip tables and lake folders, and the CSV
  writer and reader for summary files.
- ``farebox.operators``: DataFrame-to-DataFrame operators (demand, rollups,
  profiling, normalisation, link extraction, validation).
- ``farebox.plans``: the named jobs, each a function of ``(spark, root)``
  over a folder holding the trip tables.
- ``farebox.streaming``: the daily summary kept current over arriving files,
  as a Structured Streaming query and as a file-batch upsert.
- ``farebox.session``: a session with the settings the jobs are written for.

Run a job with ``python -m farebox JOB ROOT``; ``python -m farebox --list``
names them.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
