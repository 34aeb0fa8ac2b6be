"""Store token ids in flat binary shards, with a minimal perfect hash index of document offsets.

A store is a directory containing:

- ``shard-N.bin``: raw little-endian token ids, with the end token after each document. Documents
  are sorted by ascending ``doc_id`` across shards, in order of N.
- ``index-N.bin``: one index partition. It contains a 32-bit pilot per key, followed by an
  ``ENTRY_DTYPE`` record per key. The keys themselves are not stored.
- ``records``: a Parquet table of the keys and their locations.
- ``manifest.json``: the token id dtype, token counts and number of index partitions. It is written
  last as a commit marker, so a directory without it is not a valid store.

A key consists of ``doc_id`` and ``copy_no``, the zero-based row number within that id. Reading a
document takes three range reads regardless of store size: its pilot, its entry and its token ids.
"""

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from math import ceil, isqrt
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from feedclean.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    slice_by_size,
    text_slices,
)
from feedclean.llm.corpus import select_texts_with_id
from feedclean.llm.encoding import Encoder
from feedclean.llm.perfect_hash import (
    compute_buckets,
    find_pilots,
    compute_fingerprints,
    compute_slots,
)
from feedclean.sources.files import Folder

KEY_COLUMNS = ("doc_id", "copy_no")
PILOT_DTYPE = np.dtype("<i4")
ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

_LOCATION_FIELDS = ENTRY_DTYPE.names[1:]
_RECORDS_SCHEMA = (
    "doc_id bigint, copy_no bigint, offset bigint, shard int, n_tokens int"
)
_SLICE_BYTES = 2**22
_SPARK_HASH_SEED = 42


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a location, accepting Hadoop-style URIs."""
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(root: str, name: str) -> pa.NativeFile:
    fs, root_path = _resolve_filesystem(root)
    return fs.open_input_file(f"{root_path}/{name}")


@contextmanager
def _create(root: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. Task retries write identical bytes."""
    fs, root_path = _resolve_filesystem(root)
    temp_path = f"{root_path}/_draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, f"{root_path}/{name}")


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:07d}.bin"


def _index_name(partition_id: int) -> str:
    return f"index-{partition_id:07d}.bin"


def _read(
    file: pa.NativeFile, dtype: np.dtype, count: int, byte_offset: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype, count
    )


def _extract_keys(table: pa.Table) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in KEY_COLUMNS], axis=1)


def _part(partition_count: int) -> Column:
    return F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(partition_count))


@dataclass(frozen=True)
class TokenStore:
    """Reader for a committed store at ``root``, a local path or a URI that Arrow can open."""

    root: str
    id_type: str
    end_id: int
    shard_tokens: list[int]
    index_parts: int

    @classmethod
    def open(cls, root: str) -> "TokenStore":
        with _open(root, "manifest.json") as file:
            return cls(root, **json.loads(file.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the keys of all stored documents."""
        return (
            spark.read.schema(_RECORDS_SCHEMA)
            .parquet(f"{self.root}/records")
            .select(*KEY_COLUMNS)
        )

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        dtype = np.dtype(self.id_type)
        with _open(self.root, _shard_name(shard)) as file:
            return _read(file, dtype, count, offset * dtype.itemsize)

    def get(self, doc_id: int, copy_no: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including the end token, or None if it is not found.

        The lookup takes constant time and does not use Spark.
        """
        key = np.array([[doc_id, copy_no]], "<i8")
        key_hash = _SPARK_HASH_SEED
        for value in key[0]:
            key_hash = xxh64_intdigest(value.tobytes(), key_hash)
        partition_id = int(np.uint64(key_hash).view(np.int64)) % self.index_parts
        with _open(self.root, _index_name(partition_id)) as index:
            if not (
                size := index.size() // (PILOT_DTYPE.itemsize + ENTRY_DTYPE.itemsize)
            ):
                return None
            pilot = _read(
                index,
                PILOT_DTYPE,
                1,
                compute_buckets(key, size)[0] * PILOT_DTYPE.itemsize,
            )
            slot = compute_slots(key, pilot, size)[0]
            entry = _read(
                index,
                ENTRY_DTYPE,
                1,
                size * PILOT_DTYPE.itemsize + slot * ENTRY_DTYPE.itemsize,
            )[0]
        if entry["fingerprint"] != compute_fingerprints(key)[0]:
            return None
        return self._ids(entry["shard"], entry["offset"], entry["n_tokens"])

    def _locate(self, lookups: pa.Table) -> pa.Table:
        with _open(self.root, _index_name(lookups["part"][0].as_py())) as index:
            size = index.size() // (PILOT_DTYPE.itemsize + ENTRY_DTYPE.itemsize)
            pilots = _read(index, PILOT_DTYPE, size, 0)
            entries = _read(index, ENTRY_DTYPE, size, pilots.nbytes)
        lookups = (
            lookups.select(KEY_COLUMNS) if size else lookups.select(KEY_COLUMNS)[:0]
        )
        keys = _extract_keys(lookups)
        entries = entries[
            compute_slots(keys, pilots[compute_buckets(keys, size)], size)
        ]
        for name in _LOCATION_FIELDS:
            lookups = lookups.append_column(name, pa.array(entries[name].copy()))
        return lookups.filter(entries["fingerprint"] == compute_fingerprints(keys))

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_starts = lengths_to_offsets(self.shard_tokens)
        for batch in batches:
            for row_slice in slice_by_size(
                batch["n_tokens"].to_numpy(), _SLICE_BYTES // 4
            ):
                offsets, shards, counts = (
                    batch[row_slice][name].to_numpy() for name in _LOCATION_FIELDS
                )
                # Coalesce reads of documents that are contiguous within a shard.
                output_offsets = lengths_to_offsets(counts)
                gaps = (
                    np.flatnonzero(
                        np.diff(shards) | np.diff(offsets - output_offsets[:-1])
                    )
                    + 1
                )
                runs = [
                    self._ids(
                        shards[start],
                        offsets[start],
                        output_offsets[end] - output_offsets[start],
                    )
                    for start, end in pairwise([0, *gaps, len(counts)])
                ]
                ids = from_byte_buffer(
                    np.concatenate(runs, dtype="<u4"), 4 * output_offsets
                ).cast(pa.binary())
                values = [shard_starts[shards] + offsets, counts.astype(np.int64), ids]
                keys = batch[row_slice].select(KEY_COLUMNS).columns
                yield pa.record_batch(
                    [*keys, *values], [*KEY_COLUMNS, "start", "n_tokens", "ids"]
                )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up keys in bulk and read their documents from the shards.

        ``keys`` must have ``doc_id`` and may have ``copy_no``, which defaults to 0. Returns one row
        per distinct key found in the store: the key, the document's global token offset as
        ``start``, ``n_tokens``, and the ``ids`` as little-endian unsigned 32-bit integers.
        """
        if "copy_no" not in keys.columns:
            keys = keys.withColumn("copy_no", F.lit(0))
        schema = (
            "doc_id bigint, copy_no bigint, start bigint, n_tokens bigint, ids binary"
        )
        return (
            keys.select(*(F.col(name).cast("bigint") for name in KEY_COLUMNS))
            .dropna()
            .distinct()
            .withColumn("part", _part(self.index_parts))
            .groupBy("part")
            .applyInArrow(lambda lookups: self._locate(lookups), _RECORDS_SCHEMA)
            .repartition("shard", F.floor(F.col("offset") * 4 / _SLICE_BYTES))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(lambda batches: self._load(batches), schema)
        )


def _repartition_by_id_range(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition by ``doc_id``, raising the default partition count to fit ``shard_bytes``."""
    min_partitions = ceil(
        (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) / shard_bytes
    )
    if min_partitions > int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return texts.repartitionByRange(min_partitions, "doc_id")
    return texts.repartitionByRange("doc_id")


def _write_shards(
    texts: DataFrame, root: str, tokenizer: Tokenizer, end_id: int, id_type: str
) -> None:
    """Write one shard per partition from ``_repartition_by_id_range``, plus the records table."""
    # Workers retain broadcast values between tasks, so the cache of encoded words is reused too.
    encoder_broadcast = texts.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(*encoder_broadcast.value)
        tokens_written = 0
        with _create(root, _shard_name(first_batch["shard"][0].as_py())) as file:
            for batch in chain([first_batch], batches):
                for docs in (
                    batch[row_slice]
                    for row_slice in text_slices(batch["text"], _SLICE_BYTES)
                ):
                    ids, offsets = encoder.encode(docs["text"])
                    file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
                    offsets = tokens_written + offsets + np.arange(len(offsets))
                    tokens_written, counts = offsets[-1], np.diff(offsets).astype(
                        np.int32
                    )
                    columns = [
                        *docs.select(KEY_COLUMNS).columns,
                        offsets[:-1],
                        docs["shard"],
                        counts,
                    ]
                    yield pa.record_batch(columns, [*KEY_COLUMNS, *_LOCATION_FIELDS])

    copy_no = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) - 1
    (
        texts.withColumn("copy_no", copy_no.cast("bigint"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(write_shard, _RECORDS_SCHEMA)
        .write.parquet(f"{root}/records")
    )
    encoder_broadcast.unpersist()


def _write_index(records: DataFrame, root: str, partition_count: int) -> None:
    def write_partition(table: pa.Table) -> pa.Table:
        partition_id = table["part"][0].as_py()
        table = table.drop_null()
        keys = _extract_keys(table)
        pilots = find_pilots(keys)
        entries = np.zeros(len(keys), ENTRY_DTYPE)
        slots = compute_slots(keys, pilots[compute_buckets(keys, len(keys))], len(keys))
        entries["fingerprint"][slots] = compute_fingerprints(keys)
        for name in _LOCATION_FIELDS:
            entries[name][slots] = table[name].to_numpy()
        with _create(root, _index_name(partition_id)) as file:
            file.write(pilots.astype(PILOT_DTYPE).tobytes() + entries.tobytes())
        return pa.table({"part": [partition_id]})

    # Write a file for empty partitions too, so that a missing file is always an error.
    all_partitions = records.sparkSession.range(partition_count).toDF("part")
    (
        records.withColumn("part", _part(partition_count))
        .unionByName(all_partitions, allowMissingColumns=True)
        .groupBy("part")
        .applyInArrow(write_partition, "part bigint")
        .write.save(format="noop", mode="append")
    )


def write_tokens(
    docs: DataFrame,
    root: str,
    tokenizer_file: str,
    end_id: int = 0,
    *,
    shard_bytes: int = 2**29,
) -> TokenStore:
    """Tokenize each text in full and write a store to the directory ``root``, which must be empty.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Token ids use two bytes if they
    all fit, otherwise four. Each shard covers at most roughly ``shard_bytes`` of text, so the work
    per task does not grow with the corpus.

    Null texts are treated as empty and stored as just ``end_id``. Rows with a null id are dropped.
    All other rows are stored, preserving documents upsampled by a data mix: rows with the same id
    are numbered in text order. Other columns are ignored, and empty input produces an empty store.
    """
    if shard_bytes < 1:
        raise ValueError("shard_bytes must be positive")
    spark = docs.sparkSession
    root = Folder(spark, root).full_uri()
    fs, root_path = _resolve_filesystem(root)
    if fs.get_file_info(FileSelector(root_path, allow_not_found=True)):
        raise FileExistsError(f"{root} is not empty")
    fs.create_dir(root_path)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"

    _write_shards(
        _repartition_by_id_range(select_texts_with_id(docs), shard_bytes),
        root,
        tokenizer,
        end_id,
        id_type,
    )
    records = spark.read.schema(_RECORDS_SCHEMA).parquet(f"{root}/records")
    shard_stats = (
        records.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).collect()
    )
    token_counts = {shard: token_count for shard, token_count, _ in shard_stats}
    shard_tokens = [
        token_counts.get(shard, 0) for shard in range(max(token_counts, default=-1) + 1)
    ]
    # Partition count and size both scale with sqrt(key count): 1.4 million keys each at 30 billion.
    partition_count = isqrt(sum(doc_count for _, _, doc_count in shard_stats)) // 8 + 1
    _write_index(records, root, partition_count)

    manifest = asdict(TokenStore(root, id_type, end_id, shard_tokens, partition_count))
    del manifest["root"]
    with _create(root, "manifest.json") as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore.open(root)
