"""Partition a corpus into similarly sized chunks and compute document frequencies of their keys.

Deduplication generates about one key per word, far too many to shuffle as rows. Each chunk instead
pre-aggregates its keys and emits *packed rows*: one per target partition (``address``), with each
column packed into a binary value. Even a hot key thus costs only one entry per chunk.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    lookup_indices,
    find_run_starts,
)
from feedclean.llm.corpus import saved, deduplicate_texts_by_id
from feedclean.operators.joins import join_lookup

# Within these bounds, chunks grow with the square root of the corpus size to keep packed rows full.
MIN_CHUNK_BYTES = 2**19
MAX_CHUNK_BYTES = 2**25
_TEXT_BYTES_PER_PACKED_ROW = 2**15


def pack_by_partition(partition_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per partition, with each column's entries packed into a binary value."""
    order = np.argsort(partition_ids, kind="stable")
    starts = find_run_starts(partition_ids[order])
    offsets = np.append(starts, len(order))
    packed = {}
    for name, column in columns.items():
        entries = column[order]
        packed[name] = from_byte_buffer(entries, offsets * entries[:1].nbytes).cast(
            pa.binary()
        )
    return pa.table(
        {"address": partition_ids[order[starts]].astype(np.int32), **packed}
    )


def unpack_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a packed binary column into a flat array of ``dtype``."""
    return to_byte_buffer(column)[0].view(dtype)


def embed_partition_ids(keys: np.ndarray, partition_count: int) -> np.ndarray:
    """Map each hash's upper 32 bits to a partition id, so only the lower 32 need to be shuffled."""
    return (keys >> 32) * np.uint64(partition_count) >> 32 << 32 | keys.astype(
        np.uint32
    )


def read_chunk_documents(chunk: pa.Table) -> pa.Table:
    """Return a chunk's ``doc_id`` and ``text``, sorted by id.

    ``is_copy`` flags exact duplicates of a document with a smaller id.
    """
    duplicate_ids = chunk.filter(pc.is_null(chunk["text"]))["doc_id"].combine_chunks()
    docs = chunk.select(["doc_id", "text"]).drop_null().sort_by("doc_id")
    return docs.append_column("is_copy", pc.is_in(docs["doc_id"], duplicate_ids))


def read_unique_documents(chunk: pa.Table) -> pa.Table:
    """Return a chunk's documents, excluding exact duplicates."""
    docs = read_chunk_documents(chunk)
    return docs.filter(pc.invert(docs["is_copy"]))


def lookup_document_frequencies(
    keys: np.ndarray, shared: pa.Table, partition_count: int
) -> np.ndarray:
    """Look up how many unique documents contain each key, defaulting to 1.

    ``shared`` is the chunk's partition of ``Chunks.shared_keys``.
    """
    keys_per_row = pc.binary_length(shared["keys"]).to_numpy() // 4
    senders = np.repeat(shared["sender"].to_numpy().astype(np.uint64), keys_per_row)
    shared_keys = senders << 32 | unpack_column(shared["keys"], np.uint32)
    counts = np.append(unpack_column(shared["counts"], np.int64), 1)
    return counts[
        lookup_indices(shared_keys, embed_partition_ids(keys, partition_count))
    ]


def _with_sender(address: pa.Scalar, table: pa.Table) -> pa.Table:
    return table.append_column("sender", pa.repeat(address, len(table)))


def _count_shared_keys(address: tuple[pa.Scalar], asked: pa.Table) -> pa.Table:
    keys = unpack_column(asked["keys"], np.uint32)
    senders = np.repeat(
        asked["sender"].to_numpy(), pc.binary_length(asked["keys"]).to_numpy() // 4
    )
    group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    counts = np.bincount(group_ids, unpack_column(asked["counts"], np.uint32)).astype(
        np.int64
    )[group_ids]
    shared_idx = np.flatnonzero(counts > 1)
    return _with_sender(
        address[0],
        pack_by_partition(
            senders[shared_idx], keys=keys[shared_idx], counts=counts[shared_idx]
        ),
    )


@dataclass(frozen=True)
class Chunks:
    """A corpus hash-partitioned into ``count`` chunks, each identified by its ``address``.

    ``rows`` holds the texts, plus a marker row with null text for each exact duplicate. ``copies``
    maps each duplicate's ``doc_id`` to ``original_id``, the smallest id with the same text. All
    passes over the chunks within one query reuse the same shuffle, so texts are shuffled only once.
    """

    rows: DataFrame
    copies: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, chunk_bytes: int | None = None) -> "Chunks":
        """Hash-partition documents by id, so large groups of duplicates do not cause skew."""
        texts = deduplicate_texts_by_id(docs)
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        digests = saved(
            texts.select("doc_id", digest, F.octet_length("text").alias("size"))
        )
        duplicate_groups = (
            digests.groupBy("digest")
            .agg(F.min("doc_id").alias("original_id"), F.count("*").alias("holders"))
            .where("holders > 1")
        )
        duplicates = saved(
            join_lookup(digests, saved(duplicate_groups), "digest")
            .where("doc_id > original_id")
            .select("doc_id", "original_id")
        )

        total_bytes = digests.agg(F.sum(F.col("size") + 64)).first()[0] or 1
        target_bytes = isqrt(total_bytes * _TEXT_BYTES_PER_PACKED_ROW)
        chunk_count = ceil(
            total_bytes
            / (chunk_bytes or min(max(target_bytes, MIN_CHUNK_BYTES), MAX_CHUNK_BYTES))
        )
        rows = texts.unionByName(duplicates.select("doc_id"), allowMissingColumns=True)
        partition_id = F.pmod(F.xxhash64("doc_id"), F.lit(chunk_count)).cast("int")
        return cls(rows.withColumn("address", partition_id), duplicates, chunk_count)

    def shared_keys(
        self, extract_keys: Callable[[pa.ChunkedArray], np.ndarray]
    ) -> DataFrame:
        """Return packed keys and counts per chunk, for keys found in multiple unique documents.

        ``extract_keys`` returns each text's distinct 64-bit keys, concatenated into one array. Keys
        are truncated for the shuffle, so collisions may inflate a count, but every chunk sees the
        same value.
        """
        chunk_count = self.count

        def count_local_keys(address: tuple[pa.Scalar], chunk: pa.Table) -> pa.Table:
            local_keys = embed_partition_ids(
                extract_keys(read_unique_documents(chunk)["text"]), chunk_count
            )
            keys, counts = np.unique(local_keys, return_counts=True)
            packed = {
                "keys": keys.astype(np.uint32),
                "counts": counts.astype(np.uint32),
            }
            return _with_sender(address[0], pack_by_partition(keys >> 32, **packed))

        schema = "address int, keys binary, counts binary, sender int"
        partial_counts = self.rows.groupBy("address").applyInArrow(
            count_local_keys, schema
        )
        return partial_counts.groupBy("address").applyInArrow(
            _count_shared_keys, schema
        )

    def receive(
        self,
        packed_rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the chunks with ``packed_rows`` by ``address`` and apply ``func`` to each pair."""
        cogrouped = self.rows.groupBy("address").cogroup(packed_rows.groupBy("address"))
        return cogrouped.applyInArrow(func, schema)
