"""Operators on key/value messages: building and reading payloads, compaction, key statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Microsecond timestamps in message text, so a reader gets back the exact instant.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def kv_messages(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """Project any table to string ``key`` and ``value`` columns (numbers become text)."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(k.cast("string").alias("key"), v.cast("string").alias("value"))


def json_text(*cols: str) -> Column:
    """The named columns as a JSON object; NULLs are written as null, timestamps to the
    microsecond, numbers as JSON numbers (read back exactly with a typed schema)."""
    return F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {"timestampFormat": TIMESTAMP_TEXT, "ignoreNullFields": "false"},
    )


#: White space that JSON allows around a value.
JSON_SPACE = " \t\n\r"
#: How the parser names the types of JSON numbers.
_NUMBERS = r"^(BIGINT|DOUBLE|DECIMAL.*)$"


def json_members(value: Column, members: dict[str, str]) -> Column:
    """The named members of a text that is one whole JSON object, as a struct; NULL for any other text.

    ``members`` gives each member's kind: ``string``, ``long`` (a number without fraction or exponent
    that fits 64 bits) or ``double`` (any number). A member that is absent or of another kind is NULL.
    """
    # The parser ignores what follows the first value. Text that follows it could go on either in an
    # array or in an object, never in both, so a text that fits both has nothing after its value.
    inside = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    whole = F.try_parse_json(F.concat(F.lit('{"":'), value, F.lit("}"))).isNotNull() & inside.isNotNull()
    is_object = F.ltrim(value, F.lit(JSON_SPACE)).startswith("{")

    def member(name: str, kind: str) -> Column:
        path = f"$[0]['{name}']"
        found = F.schema_of_variant(F.try_variant_get(inside, path, "variant"))
        fits = {"string": found == "STRING", "long": found == "BIGINT", "double": found.rlike(_NUMBERS)}[kind]
        return F.when(fits, F.try_variant_get(inside, path, kind)).alias(name)

    return F.when(whole & is_object, F.struct(*[member(name, kind) for name, kind in members.items()]))


def compact(messages: DataFrame, key: str = "key", order: tuple[str, ...] = ("created_at", "msg_id")) -> DataFrame:
    """The compacted view of a topic: per non-NULL key the latest record by ``order``;
    a key whose latest value is NULL (a tombstone) is deleted."""
    row = F.struct(*[F.col(c) for c in messages.columns if c != key])
    rank = F.struct(*[F.col(c) for c in order])
    latest = (
        messages.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(row, rank).alias("_r"))
        .select(key, "_r.*")
    )
    return latest.filter(F.col("value").isNotNull())


def key_counts(messages: DataFrame, key: str = "key", record_id: str = "msg_id") -> DataFrame:
    """Per key: rows, distinct records and distinct tombstones. Pre-aggregates by
    (key, record id), so a hot key spreads over the shuffle by its record ids."""
    per_record = messages.groupBy(key, record_id).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.col("value").isNull().cast("int")).alias("_t")
    )
    return per_record.groupBy(key).agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum("_t").cast("long").alias("tombstones"),
    )
