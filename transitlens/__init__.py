"""transitlens: transit feed analytics as composable Spark DataFrame jobs.

The package turns a bus network's timetable (GTFS) and its live vehicle
positions (GTFS-Realtime) into arrival, congestion and feed-health models and
marts.  Every operator is a function from DataFrames to a DataFrame, so the
whole pipeline is one logical plan per mart that Catalyst optimises.

Sub-packages:

* ``functions``  column expressions (GTFS times, local service dates,
  exact rounding, WKT geometry text)
* ``sources``    scans and sinks (landed feed frames, timetable archives,
  the ping store, versioned table publishing)
* ``operators``  staging filters, arrival and congestion models, network
  helpers and data checks
* ``plans``      marts, dashboard queries and the batch jobs that chain them
* ``streaming``  Structured Streaming forms of ingest and the incremental
  aggregates
"""

__version__ = "0.1.0"
