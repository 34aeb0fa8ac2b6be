"""Detect bursts of repeated messages for the same pin, such as retries from a stuck client.

Spark's session windows require a watermark, which drops late messages and withholds open sessions.
Instead, sessions are kept in Spark's state store, with pins grouped into shards because passing a
state to Python takes milliseconds, however small it is. The cost of a batch depends on the size of
the shards it touches. The sessions table is written but never read back.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedclean.functions.times import MICROS_PER_SECOND, time_bucket
from feedclean.operators.messages import parse_messages
from feedclean.schema import to_ddl
from feedclean.sources.tables import IS_DELETED, Table
from feedclean.sources.topics import Topic
from feedclean.streaming.running import Progress, upsert_stream

SESSION_GAP_SECONDS = 30 * 60

# Number of state shards that pins are hashed into. Checkpointed state depends on this value.
SESSION_SHARDS = 4096

_SESSION_KEY = ("unique_id", "first_ts")

# Metrics for a span of messages, and the aggregate that merges each. Times are in microseconds.
_SESSION_AGGREGATES = {
    "first_ts": "min",
    "last_ts": "max",
    "message_total": "sum",
    "value_bytes": "sum",
}
_SPAN_TYPES = {"unique_id": "string", **dict.fromkeys(_SESSION_AGGREGATES, "bigint")}
_SPAN_SCHEMA = to_ddl(_SPAN_TYPES)
_STATE_SCHEMA = to_ddl({name: f"array<{dtype}>" for name, dtype in _SPAN_TYPES.items()})


def _preaggregate_spans(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each pin's messages within each task to avoid shuffling large bursts.

    Messages are grouped by time bucket. A bucket is one gap wide, so its messages share a session.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(["unique_id", "slot"], use_threads=False)
            spans = grouped.aggregate(list(_SESSION_AGGREGATES.items())).drop_columns(
                "slot"
            )
            yield from spans.rename_columns(
                ["unique_id", *_SESSION_AGGREGATES]
            ).to_batches()

    return messages.select(
        "unique_id",
        time_bucket("msg_ts", gap_seconds).alias("slot"),
        F.unix_micros("msg_ts").alias("first_ts"),
        F.unix_micros("msg_ts").alias("last_ts"),
        F.lit(1).alias("message_total"),
        F.octet_length("msg_value").alias("value_bytes"),
    ).mapInArrow(aggregate_batches, _SPAN_SCHEMA)


def _compute_session_changes(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Return new and updated sessions, plus tombstones for sessions whose start moved earlier."""
    gap_micros = gap_seconds * MICROS_PER_SECOND

    def merge_spans(spans: Iterable[tuple]) -> list[tuple]:
        sessions = []
        for pin_id, start, end, count, num_bytes in sorted(spans):
            if (
                sessions
                and pin_id == sessions[-1][0]
                and start - sessions[-1][2] <= gap_micros
            ):
                _, start, prev_end, prev_count, prev_bytes = sessions.pop()
                end = max(end, prev_end)
                count = count + prev_count
                num_bytes = num_bytes + prev_bytes
            sessions.append((pin_id, start, end, count, num_bytes))
        return sessions

    def update_state(
        _shard: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        sessions = previous = (
            set(zip(*state.get, strict=True)) if state.exists else set()
        )
        for pdf in pdfs:
            new_spans = zip(*(pdf[name].tolist() for name in _SPAN_TYPES), strict=True)
            sessions = merge_spans(chain(sessions, new_spans))
        state.update(tuple(map(list, zip(*sessions, strict=True))))

        session_keys = {session[:2] for session in sessions}
        changes = [(*session, False) for session in sessions if session not in previous]
        changes += [
            (*session, True) for session in previous if session[:2] not in session_keys
        ]
        yield pd.DataFrame(changes, columns=[*_SPAN_TYPES, IS_DELETED])

    sharded_df = spans.withColumn(
        "shard", F.pmod(F.xxhash64("unique_id"), F.lit(SESSION_SHARDS))
    )
    changes_df = sharded_df.groupBy("shard").applyInPandasWithState(
        update_state,
        f"{_SPAN_SCHEMA}, {IS_DELETED} boolean",
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.withColumns(
        {name: F.timestamp_micros(name) for name in ("first_ts", "last_ts")}
    )


def start_session_tracker(
    topic: Topic,
    sessions: Table,
    progress: Progress,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Track each pin's sessions: consecutive messages at most ``gap_seconds`` apart.

    A late message can extend any session or merge two, so sessions are never evicted. A pin's
    state grows by four numbers per session.
    """
    messages = parse_messages(topic.read_stream(), ["unique_id"])
    spans = _preaggregate_spans(
        messages.dropna(subset=["unique_id", "msg_ts"]), gap_seconds
    )
    return upsert_stream(
        _compute_session_changes(spans, gap_seconds), sessions, _SESSION_KEY, progress
    )


def resend_bursts(sessions: Table) -> DataFrame:
    """Return sessions with more than one message, including open sessions."""
    return sessions.read().where(F.col("message_total") > 1)
