"""tidepool: event analytics for a shop's logs on Spark SQL and Structured Streaming.

Operators are plain functions from DataFrame to DataFrame.  Jobs in ``tidepool.plans`` read
the raw tables from a folder passed as an argument and return lazy DataFrames; jobs in
``tidepool.streaming`` run the same logic as Structured Streaming queries.
"""

__version__ = "0.1.0"
