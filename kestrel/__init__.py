"""kestrel: Spark-native jobs for a brokerage API's request logs, engagement reports and market bars.

The package is organised as

* ``functions`` – column expressions: path rules, API-key recovery, time-zone days, JSON fields.
* ``sources`` – readers for the landed tables and archives, and the warehouse sinks.
* ``operators`` – pure ``DataFrame -> DataFrame`` transforms (categorise, attribute, report, ...).
* ``plans`` – end-to-end jobs that read named tables from a folder, run operators and write results.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
