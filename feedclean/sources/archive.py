"""Archive of raw JSON records, partitioned as ``raw_data/year=YYYY/month=MM/day=DD``."""

import re
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedclean.functions.object_keys import ARCHIVE_PREFIX, day_of, folder_of
from feedclean.functions.times import date_partition_columns, date_range, utc_day
from feedclean.operators.dedup import first_per_key
from feedclean.operators.joins import fits_broadcast, join_lookup, find_paths_containing
from feedclean.schema import FIELD_TO_COLUMN, FIELD_TYPES, MESSAGE_POSITION, to_ddl
from feedclean.session import insisting_on
from feedclean.sources.files import Folder, load_label

# Ingestion metadata stored with each record.
ARRIVAL_TYPES = {
    "seq": "bigint",
    "ingest_ts": "timestamp",
    "msg_partition": "bigint",
    "msg_offset": "bigint",
}
ARRIVAL_ORDER = tuple(ARRIVAL_TYPES)

ARCHIVE_SCHEMA = to_ddl(ARRIVAL_TYPES | FIELD_TYPES)
DAY_PARTITION_COLUMNS = ("year", "month", "day")

_DAY_PARTITION_GLOB = "year=*/month=*/day=*"
_ALL_DAYS_GLOBS = (f"{ARCHIVE_PREFIX}/{_DAY_PARTITION_GLOB}",)

# Deduplication key: messages that match on these columns are redeliveries of the same record.
_DELIVERY_KEY = ["seq", "ingest_ts", "unique_id"]

# File names encode the ``seq`` range of sequenced messages and the version of rewritten files.
# A newer version supersedes all earlier ones.
_SEQ_RANGE_PATTERN = re.compile(r"seq_(-?\d+)_(-?\d+)_")
_FILE_VERSION_PATTERN = re.compile(
    r"(?s)(.*)/(?:edition-(\d+)-)?(.*?)(?:\.json(?:\.\w+)?)?"
)

# During a rewrite, small files are packed into one task up to this size.
_MIN_TASK_BYTES = 16 * 2**20

_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "maxRecordsPerFile": "1000000",
}


def with_archive_day(records: DataFrame) -> DataFrame:
    """Add ``archive_day``, the UTC date of ``ingest_ts``, so late records keep their own date."""
    return records.withColumn("archive_day", utc_day("ingest_ts"))


class Archive:
    """A raw record archive under ``root``, on any Hadoop file system.

    Each load is partitioned by day, written to a staging directory and marked complete before its
    files are moved into the day partitions. Partitions therefore contain only complete, plain JSON
    files that any tool can read. ``options`` are Spark JSON writer options, such as ``compression``.
    """

    def __init__(
        self, spark: SparkSession, root: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._options = {**_WRITE_OPTIONS, **(options or {})}
        self._root = Folder(spark, root)
        self._records = self._root.uri_of(ARCHIVE_PREFIX)

    def exists(self) -> bool:
        return self._root.exists(ARCHIVE_PREFIX)

    def write(self, records: DataFrame, load_id: str | None = None) -> None:
        """Append records, partitioned by the UTC date of ``ingest_ts``.

        Idempotent per ``load_id``: a retry completes an unfinished load without duplicating it.
        """
        self._write(records, load_id, "")

    def write_messages(self, records: DataFrame, load_id: str) -> None:
        """Append records like ``write``, deduplicating redeliveries of those that have a ``seq``.

        Only reads existing files in the same day partitions whose ``seq`` range overlaps the batch.
        """
        sequenced_df = records.where(F.isnotnull("seq"))
        agg_exprs = F.min("seq"), F.max("seq"), F.collect_set(utc_day("ingest_ts"))
        min_seq, max_seq, days = sequenced_df.agg(*agg_exprs).first()
        if not days:
            return self.write(records, load_id)
        new_df = first_per_key(sequenced_df, _DELIVERY_KEY, MESSAGE_POSITION)
        overlapping_files = [
            self._root.uri_of(file)
            for day in days
            for file in self._root.glob(f"{folder_of(day)}/*seq_*")
            if (match := _SEQ_RANGE_PATTERN.search(file))
            and int(match[1]) <= max_seq
            and min_seq <= int(match[2])
        ]
        if overlapping_files:
            archived_df = self._spark.read.json(overlapping_files, ARCHIVE_SCHEMA)
            new_df = new_df.join(archived_df, _DELIVERY_KEY, "left_anti")
        output_df = new_df.unionByName(records.where(F.isnull("seq")))
        return self._write(output_df, load_id, f"seq_{min_seq}_{max_seq}_")

    def _write(self, records: DataFrame, load_id: str | None, prefix: str) -> None:
        root = self._root
        marker_path = f"_loads/{load_label(load_id)}"
        if root.exists(marker_path):
            staging_dir = root.read_text(marker_path)
        else:
            staging_dir = f"_drafts/{uuid4().hex}"
            writer = (
                _to_archive_columns(records)
                .hint("rebalance", *DAY_PARTITION_COLUMNS)
                .write
            )
            writer.options(**self._options).partitionBy(*DAY_PARTITION_COLUMNS).json(
                root.claim(staging_dir)
            )
            root.write_text(marker_path, staging_dir)
        root.make(ARCHIVE_PREFIX)
        for file in root.glob(f"{staging_dir}/{_DAY_PARTITION_GLOB}/part-*"):
            partition_dir, _, name = file.replace(
                staging_dir, ARCHIVE_PREFIX
            ).rpartition("/")
            root.make(partition_dir)
            root.rename(file, f"{partition_dir}/{prefix}{name}")
        root.discard(staging_dir)

    def erase(self, ids: DataFrame) -> list[str]:
        """Delete records matching ``ids``, which must be distinct, leaving other lines unchanged.

        Each affected file is atomically superseded by a new version. Returns the URIs of the
        superseded files that the archive's owner still has to delete.
        """
        root = self._root
        lines_df = self._lines(map(folder_of, self.days()))
        for files, matched_ids in find_paths_containing(lines_df.drop("value"), ids):
            self._reissue(files, matched_ids)
        return [
            root.uri_of(file) for file in self._outdated() if not root.discard(file)
        ]

    def _sieve(
        self, files: Collection[str], ids: DataFrame, staging_dir: str
    ) -> dict[str, str]:
        """Stage ``files`` without the lines matching ``ids``; return a source-to-staged path map.

        Each file is read by a single task, so its lines are only shuffled if the join requires it.
        """
        root = self._root
        retained_df = join_lookup(
            self._lines(files), ids, "unique_id", "left_anti"
        ).drop("unique_id")
        writer = (
            retained_df if fits_broadcast(ids) else retained_df.repartition("file")
        ).write
        writer = writer.partitionBy("file").options(
            **self._options | {"maxRecordsPerFile": "0"}
        )
        no_split_conf = {
            "spark.sql.files.maxPartitionBytes": str(
                max(_MIN_TASK_BYTES, *map(root.size, files))
            ),
            "spark.sql.files.minPartitionNum": "1",
        }
        with insisting_on(self._spark, no_split_conf):
            writer.text(root.claim(staging_dir))
        part_files = list(root.glob(f"{staging_dir}/file=*/part-*"))
        staged_paths = {
            unquote(path.split("/")[-2].removeprefix("file=")): path
            for path in part_files
        }
        if len(staged_paths) < len(part_files):
            raise RuntimeError(
                f"A file of {root.uri} was split while it was copied; try again"
            )
        return staged_paths

    def _reissue(self, files: Collection[str], ids: DataFrame) -> None:
        """Write a new version of each file without the lines matching ``ids``, even if empty."""
        root = self._root
        staging_dir = f"_drafts/{uuid4().hex}"
        staged_paths = self._sieve(files, ids, staging_dir)
        for file in files:
            version, partition_dir, name = _parse_file_version(file)
            new_path = f"{partition_dir}/edition-{version + 1}-{name}.json"
            if staged_path := staged_paths.get(file):
                root.rename(staged_path, new_path + staged_path.rpartition(".txt")[2])
            else:
                root.write_text(new_path, "")
        root.discard(staging_dir)

    def days(self) -> list[date]:
        """List the partition dates in order, skipping directories with an invalid date."""
        self._require()
        partition_dirs = self._root.glob(f"{ARCHIVE_PREFIX}/{_DAY_PARTITION_GLOB}")
        return sorted(filter(None, map(day_of, partition_dirs)))

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the records for ``days``, adding ``archive_day``. No other partition is accessed.

        Missing partitions are skipped, but a missing archive raises ``FileNotFoundError``.
        """
        self._require()
        reader = self._spark.read.schema(
            f"{ARCHIVE_SCHEMA}, year int, month int, day int"
        )
        partition_dirs = list(
            filter(self._root.exists, map(folder_of, sorted(set(days))))
        )
        reader = reader.option("basePath", self._records)
        archived_df = self._current(
            reader.json(list(map(self._root.uri_of, partition_dirs))), partition_dirs
        )
        dated_df = archived_df.withColumn(
            "archive_day", F.make_date(*DAY_PARTITION_COLUMNS)
        )
        return _from_archive_columns(
            dated_df.where(F.col("archive_day").isin(list(days)))
        )

    def read_range(self, first_day: date, last_day: date) -> DataFrame:
        """Read an inclusive date range with ``read_days``."""
        return self.read_days(date_range(first_day, last_day))

    def read_inferred(self) -> DataFrame:
        """Read the full archive with schema inference, which scans the data twice."""
        archived_df = self._spark.read.json(
            self._records, None if self.days() else ARCHIVE_SCHEMA
        )
        return self._current(archived_df)

    def read_stream(self, **options: str) -> DataFrame:
        """Stream the archive's records, reading each file once and adding ``archive_day``."""
        self._require()
        reader = self._spark.readStream.options(recursiveFileLookup="true", **options)
        archived_df = self._current(reader.json(self._records, ARCHIVE_SCHEMA))
        return _from_archive_columns(with_archive_day(archived_df))

    def read_objects(self, day: date | None = None) -> DataFrame:
        """Read each file as one row of ``object_key``, ``modified_ts`` and ``body``.

        Intended for legacy archives that store one record per object. Spark skips empty files.
        """
        self._require()
        directories = filter(
            self._root.exists, [folder_of(day) if day else ARCHIVE_PREFIX]
        )
        files_df = self._spark.read.load(
            [self._root.uri_of(directory) for directory in directories],
            "binaryFile",
            "path string, modificationTime timestamp, length bigint, content binary",
            recursiveFileLookup="true",
        )
        return files_df.select(
            F.substr("path", F.lit(len(self._root.full_uri()) + 2)).alias("object_key"),
            F.col("modificationTime").alias("modified_ts"),
            F.col("content").cast("string").alias("body"),
        )

    def _outdated(self, partition_globs: Iterable[str] = _ALL_DAYS_GLOBS) -> list[str]:
        """List the files in the given partitions that are superseded by a newer version."""
        superseded = []
        for pattern in partition_globs:
            if any(self._root.glob(f"{pattern}/edition-*")):
                files = sorted(
                    self._root.glob(f"{pattern}/*.json*"), key=_parse_file_version
                )
                latest_files = {_parse_file_version(file)[1:]: file for file in files}
                superseded += sorted(set(files) - set(latest_files.values()))
        return superseded

    def _current(
        self, df: DataFrame, partition_globs: Iterable[str] = _ALL_DAYS_GLOBS
    ) -> DataFrame:
        superseded = self._outdated(partition_globs)
        return df.where(~_relative_file_path().isin(superseded)) if superseded else df

    def _lines(self, paths: Iterable[str]) -> DataFrame:
        lines_df = self._current(
            self._spark.read.text(list(map(self._root.uri_of, paths)))
        )
        unique_id = F.get_json_object("value", "$.unique_id").alias("unique_id")
        return lines_df.select(_relative_file_path().alias("file"), "value", unique_id)

    def _require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"There is no archive at {self._records}")


def _parse_file_version(file: str) -> tuple[int, str, str]:
    """Parse a path into its version, and the directory and base name shared by all versions."""
    partition_dir, version, name = _FILE_VERSION_PATTERN.fullmatch(file).groups()
    return int(version or 0), partition_dir, name


def _relative_file_path() -> Column:
    """Return each row's source file path, relative to the archive root."""
    encoded_path = F.substring_index(
        "_metadata.file_path", "/", -len(DAY_PARTITION_COLUMNS) - 2
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _to_archive_columns(records: DataFrame) -> DataFrame:
    partition_columns = date_partition_columns(utc_day("ingest_ts"))
    return records.select(
        *(F.col(column).alias(field) for field, column in FIELD_TO_COLUMN.items()),
        *(name for name in ARRIVAL_ORDER if name in records.columns),
        *(expr.alias(name) for name, expr in partition_columns.items()),
    )


def _from_archive_columns(archived_df: DataFrame) -> DataFrame:
    record_columns = (
        F.col(field).alias(column) for field, column in FIELD_TO_COLUMN.items()
    )
    return archived_df.select("archive_day", *ARRIVAL_ORDER, *record_columns)
