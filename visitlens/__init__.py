"""visitlens: session analytics over clickstream logs on Apache Spark.

The engine rolls user actions up into sessions, attaches user profiles, selects sessions by
date, demographics, search keywords and clicked categories, and reports how they spread over
duration and action-count buckets. Every operator is a DataFrame transformation, so a whole
job is one Catalyst plan from the Parquet scan to the report row.
"""

__version__ = "0.1.0"
