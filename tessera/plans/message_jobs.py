"""Jobs over ``outbound_messages``: publishing, compaction and key statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import messages as M
from tessera.session import fresh_dir
from tessera.sinks.topics import publish
from tessera.sources.tables import read_table

MESSAGE_COLUMNS = ["msg_id", "key", "value", "created_at"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outbound_messages").select(*MESSAGE_COLUMNS)


# SQL over the same tables that states each job's result (DuckDB dialect).

COMPACT_MESSAGES_SQL = """
SELECT key, msg_id, value, created_at FROM (
  SELECT DISTINCT ON (key) key, msg_id, value, created_at FROM outbound_messages
  WHERE key IS NOT NULL ORDER BY key, created_at DESC, msg_id DESC)
WHERE value IS NOT NULL
"""

MESSAGE_KEY_COUNTS_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT msg_id) AS BIGINT) AS distinct_records,
       CAST(count(DISTINCT msg_id) FILTER (WHERE value IS NULL) AS BIGINT) AS tombstones
FROM outbound_messages GROUP BY key
"""

DEDUPE_OUTBOUND_MESSAGES_SQL = "SELECT DISTINCT msg_id, key, value, created_at FROM outbound_messages"

PUBLISH_MESSAGES_SQL = "SELECT key, value FROM outbound_messages"


def compact_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value per key, tombstoned keys removed."""
    return M.compact(_messages(spark, data_dir)).select("key", "msg_id", "value", "created_at")


def message_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: records with copies, distinct records and tombstones."""
    return M.key_counts(_messages(spark, data_dir))


def dedupe_outbound_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record id; re-queued copies are equal rows, so a hash distinct."""
    return _messages(spark, data_dir).distinct()


LOAD_MESSAGE_PAYLOADS_SQL = """
SELECT DISTINCT msg_id, key, created_at,
       CASE WHEN json_type(value, '$.kind') = 'VARCHAR' THEN json_extract_string(value, '$.kind') END AS kind,
       CASE WHEN json_type(value, '$.seq') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.seq') AS BIGINT) END AS seq,
       CASE WHEN json_type(value, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(value, '$.amount') AS DOUBLE) END AS amount
FROM outbound_messages WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
"""

#: The members that the records' payloads have.
PAYLOAD = {"kind": "string", "seq": "long", "amount": "double"}
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def payload_tables(spark: SparkSession, messages: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write the records of a topic to ``output``, a new folder, and return (loaded, rejected) ones.

    A record loads when its value is one JSON object. Its members take the place of the text. Any
    other text is rejected and kept as it is; records without a value are left out. Records that were
    delivered twice are written once. Each text is read once for both tables.
    """
    before = spark.conf.get(REPEATED_NAMES)
    spark.conf.set(REPEATED_NAMES, "true")  # an object may name a member twice
    try:
        read = messages.where(F.col("value").isNotNull()).withColumn("payload", M.json_members(F.col("value"), PAYLOAD)).withColumn(
            "loaded", F.col("payload").isNotNull())
        kept = read.select("msg_id", "key", "created_at", "payload.*", F.when(~F.col("loaded"), F.col("value")).alias("value"), "loaded")
        kept.distinct().write.mode("errorifexists").partitionBy("loaded").parquet(output)
    finally:
        spark.conf.set(REPEATED_NAMES, before)
    table = spark.read.schema(kept.schema).parquet(output)
    return (table.where("loaded").select("msg_id", "key", "created_at", *PAYLOAD),
            table.where("not loaded").select("msg_id", "key", "value", "created_at"))


def load_message_payloads(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The records whose payload can be read, as a typed table, each once; the others are set aside
    in the same folder (see ``payload_tables``)."""
    return payload_tables(spark, _messages(spark, data_dir), output or f"{fresh_dir(spark, 'message-payloads')}/records")[0]


def publish_messages(
    spark: SparkSession,
    data_dir: str,
    topic: str = "outbound",
    bootstrap_servers: str = "localhost:9092",
    security_protocol: str = "PLAINTEXT",
    fmt: str = "parquet",
    path: str | None = None,
) -> DataFrame:
    """Hand every queued record to the topic writer and return what was handed over.

    With ``fmt="kafka"`` the records go to the broker; with a file format they are
    written to ``path`` with the same payload, which is what is returned.
    """
    records = _messages(spark, data_dir)
    if fmt == "kafka":
        publish(records, topic, bootstrap_servers, security_protocol)
        return records.select("key", "value")
    path = path or fresh_dir(spark, f"topic-{topic}")
    publish(records, topic, bootstrap_servers, security_protocol, fmt=fmt, path=path)
    return spark.read.format(fmt).load(path)
