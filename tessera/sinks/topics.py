"""Publishing key/value tables and streams to a message topic, and previews.

The writer is Spark's Kafka sink: ``kafka.bootstrap.servers``, ``kafka.security.protocol``
and ``topic`` are parameters, and the producer's round-robin partitioner spreads records
over the topic's partitions whatever their key (so no per-key order is kept). Delivery is
at least once: a retried task may send its records again. The format is a parameter so
that the same payload can be handed to another sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

ROUND_ROBIN_PARTITIONER = "org.apache.kafka.clients.producer.RoundRobinPartitioner"


def _options(topic: str, bootstrap_servers: str, security_protocol: str, round_robin: bool) -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.security.protocol": security_protocol,
        "topic": topic,
    }
    if round_robin:
        opts["kafka.partitioner.class"] = ROUND_ROBIN_PARTITIONER
    return opts


def topic_writer(
    messages: DataFrame,
    topic: str,
    bootstrap_servers: str = "localhost:9092",
    security_protocol: str = "PLAINTEXT",
    round_robin: bool = True,
    fmt: str = "kafka",
) -> DataFrameWriter:
    """A configured batch writer for the ``key`` and ``value`` columns of ``messages``."""
    payload = messages.select("key", "value")
    return payload.write.format(fmt).options(**_options(topic, bootstrap_servers, security_protocol, round_robin))


def publish(
    messages: DataFrame,
    topic: str,
    bootstrap_servers: str = "localhost:9092",
    security_protocol: str = "PLAINTEXT",
    round_robin: bool = True,
    fmt: str = "kafka",
    path: str | None = None,
) -> None:
    """Send every row of ``messages`` (copies and NULLs included) to ``topic``."""
    writer = topic_writer(messages, topic, bootstrap_servers, security_protocol, round_robin, fmt).mode("append")
    if path is None:
        writer.save()
    else:
        writer.save(path)


def topic_stream_writer(
    messages: DataFrame,
    topic: str,
    checkpoint: str,
    bootstrap_servers: str = "localhost:9092",
    security_protocol: str = "PLAINTEXT",
    round_robin: bool = True,
    fmt: str = "kafka",
) -> DataStreamWriter:
    """A configured stream writer; offsets are checkpointed, so a restart resends at most
    the batch in flight and never loses a record."""
    payload = messages.select("key", "value")
    return (
        payload.writeStream.format(fmt)
        .options(**_options(topic, bootstrap_servers, security_protocol, round_robin))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows (by ``order`` when given) for inspection; ``show`` it with
    ``truncate=False`` to see whole values."""
    return (df.orderBy(*order) if order else df).limit(n)
