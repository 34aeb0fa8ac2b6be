"""Apply takedown requests to the serving table as they arrive, and blocklist those pins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedclean.operators.joins import join_lookup
from feedclean.sources.tables import IS_DELETED, Table
from feedclean.sources.topics import Topic
from feedclean.streaming.cleaning import UnservedPins
from feedclean.streaming.running import Progress, for_each_batch
from feedclean.workspace import cached


def start_takedown_cleaner(
    takedowns: DataFrame,
    topic: Topic,
    serving: Table,
    barred: Table,
    progress: Progress,
) -> StreamingQuery:
    """Write cleaned pins from the topic to the serving table, and delete those taken down.

    A takedown permanently blocks its ``unique_id``, even if it has not been seen yet. Blocked IDs
    are stored in ``barred``, so they outlive the checkpoint. Both inputs feed one stream, and each
    batch applies takedowns before appending pins, so no pin can be added after its takedown.
    """
    pins = UnservedPins(topic, serving, progress)
    requests = takedowns.where(F.isnotnull("unique_id")).select("unique_id")
    barred.create(requests.schema)
    tombstones = requests.withColumn(IS_DELETED, F.lit(True))

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            new_df = pins.of_batch(batch_df.where(F.isnull(IS_DELETED)), load_id)
            deletes_df = (
                batch_df.where(IS_DELETED)
                .select(*new_df.columns, IS_DELETED)
                .distinct()
            )
            if deletes_df.count():
                barred.append(
                    deletes_df.select("unique_id").subtract(barred.read()), load_id
                )
                serving.upsert(deletes_df, ["unique_id"], f"{load_id}/takedowns")
            allowed_df = join_lookup(new_df, barred.read(), "unique_id", "left_anti")
            serving.append(allowed_df.select(*new_df.columns), load_id)

    events = pins.stream.unionByName(tombstones, allowMissingColumns=True)
    return for_each_batch(events, write_batch, progress)
