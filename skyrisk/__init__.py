"""skyrisk: score upcoming marketplace tasks against daily weather forecasts on Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``skyrisk.sources``   - typed reads and writes of the raw, forecast and mart tables
* ``skyrisk.functions`` - column expressions (UTC and local dates, zones, hazard points)
* ``skyrisk.operators`` - deduplication, joins, forecast parsing, scoring, checks
* ``skyrisk.plans``     - whole jobs over a table folder, one per published result
* ``skyrisk.streaming`` - Structured Streaming jobs over the landing area
"""

__version__ = "0.1.0"
