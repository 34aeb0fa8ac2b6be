"""Find requests that were accepted but never published to the topic.

Spark's stream-stream outer join requires watermarks, which drop late rows, and it pairs every
request for a hot pin with every message for that pin. Instead, both streams go to an append-only
event log, and each batch re-evaluates the pins and time buckets it affects. The audit results are
never read back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedclean.functions.times import add_seconds, time_bucket
from feedclean.operators.messages import parse_messages
from feedclean.operators.ordered import with_next_event
from feedclean.operators.validation import validate_records
from feedclean.sources.tables import Table
from feedclean.sources.topics import Topic
from feedclean.streaming.running import Progress, for_each_batch
from feedclean.workspace import cached, materialize

# How far a message may precede or follow, respectively, a request for the same pin and still match.
CLOCK_SKEW_SECONDS = 1
PUBLISH_DELAY_SECONDS = 60

_MATCH_WINDOW_SECONDS = CLOCK_SKEW_SECONDS + PUBLISH_DELAY_SECONDS


def _read_candidate_events(event_log: DataFrame, events: DataFrame) -> DataFrame:
    """Return logged requests that new ``events`` may affect, and all messages that may match them.

    A match is at most one time bucket away. Files outside the events' time range are skipped.
    """
    bucket = time_bucket("event_ts", _MATCH_WINDOW_SECONDS)
    is_request = F.isnotnull("request_id")
    bounds = events.agg(F.min(bucket) - 2, F.max(bucket) + 3).first()
    time_range = (
        F.timestamp_seconds(F.lit(bound).cast("bigint") * _MATCH_WINDOW_SECONDS)
        for bound in bounds
    )

    def build_join_keys(df: DataFrame, radius: int, *, requests: bool) -> DataFrame:
        nearby_bucket = F.explode(F.sequence(bucket - radius, bucket + radius)).alias(
            "slot"
        )
        return df.select(
            "unique_id", nearby_bucket, F.lit(requests).alias("is_request")
        )

    join_keys_df = build_join_keys(events.where(~is_request), 1, requests=True)
    join_keys_df = join_keys_df.union(
        build_join_keys(events, 2, requests=False)
    ).distinct()
    return (
        event_log.where(F.col("event_ts").between(*time_range))
        .withColumns({"slot": bucket, "is_request": is_request})
        .join(join_keys_df, join_keys_df.columns, "left_semi")
        .select(*event_log.columns)
    )


def _classify_requests(events: DataFrame) -> DataFrame:
    """Return each request's publish status by matching it against the messages in ``events``."""
    is_request = F.isnotnull("request_id")
    requests = events.where(is_request).withColumnRenamed("event_ts", "received_ts")
    window_start = add_seconds("received_ts", -CLOCK_SKEW_SECONDS)
    is_in_window = F.col("event_ts") <= add_seconds(
        "received_ts", PUBLISH_DELAY_SECONDS
    )
    first_msg_ts = F.when(is_in_window, F.col("event_ts"))
    return (
        with_next_event(
            requests, events.where(~is_request), "unique_id", window_start, "request_id"
        )
        .withColumns(
            {"published": F.isnotnull(first_msg_ts), "first_msg_ts": first_msg_ts}
        )
        .drop("event_ts")
    )


def start_publish_audit(
    requests: DataFrame,
    topic: Topic,
    verdicts: Table,
    sightings: Table,
    progress: Progress,
) -> StreamingQuery:
    """Record in ``verdicts`` whether each accepted request was ``published``, and when it first was.

    ``sightings`` logs the pin and timestamp of every request and message, to match late arrivals.
    """
    accepted_df = validate_records(requests).where("accepted")
    messages = parse_messages(topic.read_stream(), ["unique_id"]).where(
        F.isnotnull("unique_id")
    )
    request_id = F.coalesce(
        "request_id", F.raise_error("The audit needs numbered requests")
    )
    events = accepted_df.select(
        request_id.alias("request_id"),
        "unique_id",
        F.col("received_ts").alias("event_ts"),
    ).unionByName(
        messages.select("unique_id", F.col("msg_ts").alias("event_ts")),
        allowMissingColumns=True,
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df.distinct()) as new_events:
            candidate_events = new_events
            if sightings.exists():
                logged_events = _read_candidate_events(sightings.read(), new_events)
                candidate_events = materialize(
                    new_events.unionByName(logged_events).distinct()
                )
            verdicts.upsert(
                _classify_requests(candidate_events), ["request_id"], load_id
            )
            sightings.append(new_events, load_id)

    return for_each_batch(events, write_batch, progress)
