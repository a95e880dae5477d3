"""The raw action feed: JSON messages from the message bus, validated into action rows.

A message is rejected, with the first reason that applies, when its payload is
`null_payload` (null), `not_object` (not a complete JSON object), `bad_time` (action_time
absent, null, or not a real `yyyy-MM-dd H:mm:ss` time), or `bad_type` (a known key whose JSON
type is wrong: ids must be integers, other fields strings; a quoted id is wrong). Unknown
keys are ignored and absent keys give null. Messages whose payload text is identical are one
action, kept at its lowest offset.

Payloads are parsed once into Spark's VARIANT type (`try_parse_json`), whose per-value type
information tells an integer from a quoted number without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.timeparse import try_parse_action_time
from visitlens.schemas import ACTION_SCHEMA

ID_KEYS = {"user_id", "page_id", "click_category_id", "click_product_id"}
FEED_ROW_COLUMNS = ["feed_offset"] + [f.name for f in ACTION_SCHEMA.fields]
REJECT_REASONS = ["null_payload", "not_object", "bad_time", "bad_type"]


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _json_type(v: Column, key: str) -> Column:
    """Type name of a key's JSON value (BIGINT, STRING, DOUBLE, OBJECT<...>, VOID, ...);
    null when the key is absent."""
    return F.schema_of_variant(_field(v, key))


def _reason_of(payload: Column, v: Column) -> Column:
    """The first failing check of a message given its text and parsed payload, or null."""
    # A JSON text is an object exactly when its first non-blank character is a brace.
    is_object = payload.rlike(r"(?s)^\s*\{.*\}\s*$")
    time_text = F.when(
        _json_type(v, "action_time") == F.lit("STRING"),
        F.try_variant_get(v, "$.action_time", "string"),
    )
    type_ok = F.lit(True)
    for f in ACTION_SCHEMA.fields:
        wanted = "BIGINT" if f.name in ID_KEYS else "STRING"
        # Absent keys (null type) and JSON nulls (VOID) give null values, not type errors.
        type_ok = type_ok & F.coalesce(
            _json_type(v, f.name).isin("VOID", wanted), F.lit(True)
        )
    return (
        F.when(payload.isNull(), F.lit("null_payload"))
        .when(v.isNull() | ~is_object, F.lit("not_object"))
        .when(try_parse_action_time(time_text).isNull(), F.lit("bad_time"))
        .when(~type_ok, F.lit("bad_type"))
    )


def classify(feed: DataFrame) -> DataFrame:
    """Adds `reason` (null for an accepted message).

    The payload is parsed once per message and bound as a lambda variable, so the parse is
    not repeated for each of the checks that read it, even after the optimizer copies the
    reason into a pushed-down filter.
    """
    payload = F.col("payload")
    # The parser overlooks what follows the first value. As the first of two elements of a list, the
    # object is whole only if nothing but the list's own end follows it.
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(", 0]")))

    def alone(v: Column) -> Column:
        followed = F.try_variant_get(v, "$[1]", "long").eqNullSafe(F.lit(0)) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(followed, F.try_variant_get(v, "$[0]", "variant"))

    reason = F.transform(F.transform(F.array(listed), alone), lambda v: _reason_of(payload, v))[0]
    return feed.withColumn("reason", reason)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Every rejected message (resent copies checked again) with its reason."""
    return (
        classify(feed)
        .where(F.col("reason").isNotNull())
        .select("feed_offset", "feed_partition", "reason", "payload")
    )


def _action_columns(v: Column) -> list[Column]:
    out = []
    for f in ACTION_SCHEMA.fields:
        out.append(F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name))
    return out


def accepted_actions(feed: DataFrame) -> DataFrame:
    """Accepted messages as action rows, one per distinct payload at its lowest offset.

    Only (payload, offset) pairs are shuffled for the de-duplication, with map-side partial
    minimums; fields are extracted after it, from the kept payloads only.
    """
    accepted = classify(feed).where(F.col("reason").isNull()).select("payload", "feed_offset")
    kept = accepted.groupBy("payload").agg(F.min("feed_offset").alias("feed_offset"))
    v = F.try_parse_json("payload")
    return kept.select("feed_offset", *_action_columns(v))


def action_rows_from_payload(df: DataFrame) -> DataFrame:
    """Action columns extracted from the `payload` of already accepted messages."""
    v = F.try_parse_json("payload")
    return df.select(*[c for c in df.columns if c != "payload"], *_action_columns(v))
