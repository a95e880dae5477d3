"""Table schemas, bucket definitions and the report's column order.

Everything here is a constant: the fixed, positional layouts of the action log, the
profile dimension, the task control table and the raw action feed, plus the duration and
action-count buckets that the session report counts.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
    ]
)
ACTION_COLUMNS = [f.name for f in ACTION_SCHEMA.fields]

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)
USER_COLUMNS = [f.name for f in USER_SCHEMA.fields]
PROFILE_COLUMNS = ["age", "professional", "city", "sex"]

PROFILE_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)

TASK_SCHEMA = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("finish_time", T.StringType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("task_status", T.StringType()),
        T.StructField("task_param", T.StringType()),
    ]
)
TASK_COLUMNS = [f.name for f in TASK_SCHEMA.fields]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("search_keywords", T.ArrayType(T.StringType(), False)),
        T.StructField("click_category_ids", T.ArrayType(T.LongType(), False)),
        T.StructField("visit_length", T.LongType()),
        T.StructField("step_length", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
    ]
)
SESSION_COLUMNS = [f.name for f in SESSION_SCHEMA.fields]
ENRICHED_COLUMNS = SESSION_COLUMNS + PROFILE_COLUMNS

# What a part of a session's actions adds to its row; such states merge into session rows.
SESSION_STATE_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("search_keywords", T.ArrayType(T.StringType())),
        T.StructField("click_category_ids", T.ArrayType(T.LongType())),
        T.StructField("step_length", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
    ]
)

# Session-duration buckets of the report: (label, lowest second, highest second or None for
# open-ended). The labels overlap at their edges but the ranges do not; 0 seconds is in none.
VISIT_LENGTH_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Action-count buckets of the report: (label, lowest count, highest count or None).
STEP_LENGTH_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]

VISIT_COUNTER_COLUMNS = [f"visit_length_{label}" for label, _, _ in VISIT_LENGTH_BUCKETS]
STEP_COUNTER_COLUMNS = [f"step_length_{label}" for label, _, _ in STEP_LENGTH_BUCKETS]
COUNTER_COLUMNS = ["session_count"] + VISIT_COUNTER_COLUMNS + STEP_COUNTER_COLUMNS
RATIO_COLUMNS = [f"{c}_ratio" for c in VISIT_COUNTER_COLUMNS + STEP_COUNTER_COLUMNS]

# The report row, in the fixed order the report table stores it.
REPORT_COLUMNS = ["taskid", "session_count"] + RATIO_COLUMNS

REPORT_SCHEMA = T.StructType(
    [T.StructField("taskid", T.LongType()), T.StructField("session_count", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in RATIO_COLUMNS]
)

# Date and time text formats of the action log.
DATE_FORMAT = "yyyy-MM-dd"
ACTION_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"
CANONICAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_HOUR_FORMAT = "yyyy-MM-dd_HH"
