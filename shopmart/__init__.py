"""shopmart: Spark jobs that turn a shop's raw event log into a marketing data mart.

The package is a set of plain DataFrame functions:

* ``sources``   -- reading the event table, landed CSV lines and run telemetry;
* ``functions`` -- column expressions shared by many jobs (cleaning, normalising, parsing);
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (aggregates, windows, joins);
* ``plans``     -- whole jobs that read tables under a folder and return a result;
* ``streaming`` -- Structured Streaming versions of the jobs that follow arriving data.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
