"""Scratch storage for plan outputs."""

from collections.abc import Iterator
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.sources.archive import Archive
from feedclean.sources.jdbc import JdbcTable
from feedclean.sources.tables import DayPartitionedTable, FolderTable
from feedclean.sources.topics import FolderTopic
from feedclean.streaming.running import Progress
from feedclean.workspace import is_local_mode, new_scratch_folder

# Spark config key for the JDBC URL of a database where plans may create tables.
DATABASE_SETTING = "spark.feedclean.scratchDatabase"


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive, similarly sized ranges of the non-null ``order_col``."""
    percentiles = [i / num_batches for i in range(1, num_batches)]
    for boundary in (
        df.agg(F.percentile_approx(order_col, percentiles, 100)).first()[0] or []
    ):
        yield df.where(F.col(order_col) <= boundary)
        df = df.where(F.col(order_col) > boundary)
    yield df


class Sandbox:
    """New, empty stores in the shared directory. The same name always maps to the same store."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = new_scratch_folder(spark, "plan")
        self.progress = Progress(self.location("progress"))

    def location(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(self, name: str, initial_df: DataFrame | None = None) -> FolderTable:
        table = FolderTable(self._spark, self.location(name))
        if initial_df is not None:
            table.replace(initial_df)
        return table

    def day_table(self, name: str) -> DayPartitionedTable:
        return DayPartitionedTable(self._spark, self.location(name))

    def archive(self, initial_df: DataFrame | None = None, **options: str) -> Archive:
        archive = Archive(self._spark, self.location("archive"), options)
        if initial_df is not None:
            archive.write(initial_df)
        return archive

    def topic(self) -> FolderTopic:
        return FolderTopic(self._spark, self.location("topic"))

    def database_table(self) -> JdbcTable:
        """Return a new table in the scratch database, defaulting to an embedded Derby database."""
        url = self._spark.conf.get(DATABASE_SETTING, None) or self._embedded_database()
        return JdbcTable(self._spark, url, f"pins_{uuid4().hex[:12]}")

    def _embedded_database(self) -> str:
        if not is_local_mode(self._spark):
            raise ValueError(
                f"Set {DATABASE_SETTING} to a JDBC URL that executors can reach"
            )
        derby_dir = Path(urlparse(self._root).path)
        derby_dir.mkdir(parents=True, exist_ok=True)
        # Derby would otherwise write its log to the working directory.
        self._spark._jvm.System.setProperty(
            "derby.stream.error.file", str(derby_dir / "derby.log")
        )
        return f"jdbc:derby:{derby_dir / 'database'};create=true"
