"""Repair and reprocess pin requests rejected by the endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.operators.mending import repair_bodies
from feedclean.operators.messages import encode_json
from feedclean.operators.validation import validate_records
from feedclean.sources.tables import Table
from feedclean.sources.topics import Topic


def revalidate_requests(requests: DataFrame) -> DataFrame:
    """Repair and revalidate rejected requests, returning each result with the original ``body``."""
    rejected = validate_records(requests).where("not accepted")
    repair_input = rejected.select(
        "request_id", "received_ts", "body", F.col("body").alias("original")
    )
    revalidated = validate_records(repair_bodies(repair_input)).drop("body")
    return revalidated.withColumnsRenamed({"original": "body", "accepted": "recovered"})


def _route_outcomes(
    run_no: int, outcomes: Table, topic: Topic, quarantine: Table
) -> None:
    """Publish a run's recovered requests and quarantine the rest.

    The quarantine load is written last, so it acts as the run's commit marker.
    """
    load_id = f"redrive/{run_no}"
    if not quarantine.has_load(load_id):
        run_outcomes = outcomes.read().where(F.col("run_no") == run_no)
        metadata_columns = {"msg_ts": F.col("received_ts"), "seq": F.col("request_id")}
        messages = run_outcomes.where("recovered").withColumns(
            metadata_columns | {"msg_value": encode_json()}
        )
        topic.publish(messages, load_id)
        reject_columns = ["request_id", "received_ts", "body", "failed_fields"]
        quarantine.append(
            run_outcomes.where("not recovered").select(*reject_columns), load_id
        )


def redrive_requests(
    requests: DataFrame, topic: Topic, quarantine: Table, outcomes: Table
) -> None:
    """Repair rejected requests, publish those that now pass validation and quarantine the rest.

    ``requests`` may contain all requests or only rejected ones. Validation results are first written
    to ``outcomes``, a write-ahead log that later runs use to skip processed request ids and resume
    an interrupted run. This prevents a request from being published twice.
    """
    request_id = F.coalesce(
        "request_id", F.raise_error("A redrive needs numbered requests")
    )
    revalidated = revalidate_requests(requests.withColumn("request_id", request_id))
    last_run_no = 0
    if outcomes.exists():
        last_run_no = outcomes.read().agg(F.max("run_no")).first()[0] or 0
        _route_outcomes(last_run_no, outcomes, topic, quarantine)
        revalidated = revalidated.join(outcomes.read(), "request_id", "left_anti")
    outcomes.append(revalidated.withColumn("run_no", F.lit(last_run_no + 1)))
    if not outcomes.read().where(F.col("run_no") > last_run_no).isEmpty():
        _route_outcomes(last_run_no + 1, outcomes, topic, quarantine)
