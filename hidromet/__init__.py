"""hidromet: a Spark warehouse that sets water consumption beside weather.

Raw consumption records (one row per neighbourhood and two-month billing
period) and sub-daily weather readings are loaded into a validated star
schema, downsampled to days and two-month periods, and reported by period,
borough and development class.  Every operator is a plain DataFrame function
built from Spark's own expressions, so Catalyst plans, prunes and pushes
filters through all of them.

Layout
------
``functions``  column expressions: periods, exact decimal means, name keys,
               guarded statistics.
``sources``    readers and writers: staging loads, boundary files, table
               writes, JSON export.
``operators``  DataFrame -> DataFrame transforms: dimensions, facts, period
               reports, rankings, map data, data-quality checks, analytics.
``plans``      jobs over a folder of input tables: each returns the report a
               user asks for, and the warehouse build that publishes tables.
``streaming``  Structured Streaming jobs that keep the daily weather table and
               the consumption fact current as records arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
