"""clinigrid: conform hand-kept medical-equipment spreadsheets into keyed tables with Spark.

The package turns raw worksheet exports and device-history workbooks into event
logs, maintenance plans, an inventory, a risk register and a consolidated
maintenance history, plus the diagnostics of what could not be processed.

Layout:

* ``functions`` - column expressions (text cleaning, dates, serial splitting, keys).
* ``sources``   - reading raw tables, CSV exports, cell grids and ``.xlsx`` files; sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (conform steps, sheet layout
  detection, asset index, history consolidation, ranking, graph components).
* ``plans``     - the dataset jobs and reports a user runs, one function per job.
* ``streaming`` - incremental versions of the jobs on Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
