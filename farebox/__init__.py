"""farebox: trip-record analytics on Apache Spark.

Monthly trip files of yellow, green and for-hire services are loaded into
cumulative tables without duplicating rows on a rerun, modelled into a star
schema of trips and zones, summarised into revenue, growth and exact
percentile marts, checked for data quality, and processed as event streams
with watermarks, tumbling and session windows.

Every job is a plain function over DataFrames; Catalyst plans the work.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
