"""Column expressions shared by the operators.

All of them are built from `pyspark.sql.functions`, so they evaluate on the JVM inside
whole-stage code generation; none is a Python UDF.
"""

from visitlens.functions.buckets import bucket_counters, in_range
from visitlens.functions.lists import integer_list, split_list
from visitlens.functions.ratios import half_up_ratio
from visitlens.functions.timeparse import (
    date_or_null,
    parse_action_time,
    parse_date,
    try_parse_action_time,
)

__all__ = [
    "bucket_counters",
    "date_or_null",
    "half_up_ratio",
    "in_range",
    "integer_list",
    "parse_action_time",
    "parse_date",
    "split_list",
    "try_parse_action_time",
]
