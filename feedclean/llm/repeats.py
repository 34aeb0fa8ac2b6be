"""Remove substrings that already occur in an earlier document by merging suffix indexes.

A corpus is too large to index in a single task, so it is partitioned by content:

1. Split texts into segments so that identical windows have the same anchor (minimizer). Segments
   whose anchor occurs in only one document cannot contain a duplicate and are not shuffled.
2. Shuffle the remaining segments by anchor. Each partition splits its distinct segments into
   shards, computes the Burrows-Wheeler transform of each shard, and merges the transforms.
   Intervals of rows with a common prefix of a full window are the duplicates.
3. Shuffle the duplicate spans back to their documents and remove them.

Identical texts and segments are deduplicated before each shuffle and index build, since all but the
earliest are removed entirely. To limit skew, segments with a hot anchor are partitioned by window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedclean.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
    find_run_starts,
    slice_by_size,
)
from feedclean.llm.bwt import merge_transforms, suffix_order
from feedclean.llm.chunks import (
    Chunks,
    embed_partition_ids,
    read_chunk_documents,
    lookup_document_frequencies,
    read_unique_documents,
    pack_by_partition,
    unpack_column,
)
from feedclean.llm.segments import (
    Segments,
    find_anchor_runs,
    segment_width,
    build_symbol_matrix,
    windows_per_segment,
)

# Sized so that sorting a shard and merging a batch of complete anchor groups fit in the CPU cache.
_SHARD_SYMBOLS = 2**14
_MERGE_SYMBOLS = 2**16

_SPANS_SCHEMA = "address int, doc_id binary, start binary, end binary"
_SEGMENTS_OR_SPANS_SCHEMA = (
    f"{_SPANS_SCHEMA}, anchor binary, sender binary, symbols binary"
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _pack_spans(
    partition_id, doc_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Table:
    partition_ids = np.broadcast_to(partition_id, len(doc_id))
    return pack_by_partition(
        partition_ids,
        doc_id=doc_id,
        start=start.astype(np.int32),
        end=end.astype(np.int32),
    )


def _find_duplicate_windows(
    rows: np.ndarray, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and offset of each window that also occurs in a row with a smaller doc id."""
    sizes = rows.argmin(axis=1) + 1
    symbols = rows[np.arange(rows.shape[1]) < sizes[:, None]]
    offsets = lengths_to_offsets(sizes)
    transforms, positions = [], []
    for row_slice in slice_by_size(sizes, _SHARD_SYMBOLS):
        shard = symbols[offsets[row_slice.start] : offsets[row_slice.stop]]
        suffix_array = suffix_order(shard)
        transforms.append(shard[suffix_array - 1])
        positions.append(offsets[row_slice.start] + suffix_array)
    interleave, lcp = merge_transforms(transforms, window)

    matches_previous = lcp == window
    is_repeated = matches_previous | np.append(matches_previous[1:], False)
    position = np.concatenate(positions)[interleave[is_repeated]]
    row = np.repeat(np.arange(len(rows)), sizes)[position]
    is_run_start = ~matches_previous[is_repeated]
    min_doc_ids = np.minimum.reduceat(doc_ids[row], np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    is_duplicate = doc_ids[row] > min_doc_ids
    return row[is_duplicate], (position - offsets[row])[is_duplicate]


def _find_duplicate_ranges(
    segments: Segments, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's duplicated offset range, which is empty or reversed if it has none."""
    codes, min_doc_ids = segments.spellings()
    representatives = np.empty(len(min_doc_ids), np.int64)
    representatives[codes] = np.arange(len(codes))
    starts = np.full(len(min_doc_ids), segment_width(window))
    ends = np.zeros(len(min_doc_ids), np.int64)

    # Skip anchors with only one distinct segment, as there is nothing to merge.
    by_anchor = np.argsort(segments.anchor[representatives])
    counts = np.diff(
        find_run_starts(segments.anchor[representatives[by_anchor]]),
        append=len(by_anchor),
    )
    candidates = by_anchor[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    anchor_offsets = lengths_to_offsets(counts)
    for anchor_slice in slice_by_size(counts * segment_width(window), _MERGE_SYMBOLS):
        group = candidates[
            anchor_offsets[anchor_slice.start] : anchor_offsets[anchor_slice.stop]
        ]
        group = group[np.argsort(min_doc_ids[group])]
        row, offset = _find_duplicate_windows(
            segments.symbols[representatives[group]], min_doc_ids[group], window
        )
        np.minimum.at(starts, group[row], offset)
        np.maximum.at(ends, group[row], offset + window)

    is_duplicate = segments.doc_id > min_doc_ids[codes]
    lengths = segments.end - segments.start
    return np.where(is_duplicate, 0, starts[codes]), np.where(
        is_duplicate, lengths, ends[codes]
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side steps of substring deduplication, in execution order."""

    window: int
    hot_holders: int
    address_count: int

    def anchors_of(self, texts: pa.ChunkedArray) -> np.ndarray:
        anchors, text_indices, _, _ = find_anchor_runs(
            *to_byte_buffer(texts), self.window
        )
        pair_hashes = anchors + text_indices.view(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(pair_hashes)
        return anchors[order[find_run_starts(pair_hashes[order])]]

    def _shared_segments(
        self, docs: pa.Table, shared_anchors: pa.Table
    ) -> tuple[Segments, np.ndarray]:
        data, offsets = to_byte_buffer(docs["text"])
        anchors, text_indices, starts, window_counts = find_anchor_runs(
            data, offsets, self.window
        )
        doc_freqs = lookup_document_frequencies(
            anchors, shared_anchors, self.address_count
        )
        max_windows = windows_per_segment(self.window)
        segment_counts = np.where(doc_freqs > 1, -(-window_counts // max_windows), 0)
        run = np.repeat(np.arange(len(segment_counts)), segment_counts)
        shifts = max_windows * concat_ranges(0, segment_counts)
        starts = starts[run] + shifts
        text_indices = text_indices[run]
        lengths = np.minimum(window_counts[run] - shifts, max_windows) + self.window - 1
        symbols = build_symbol_matrix(data + 1, starts, lengths, self.window)
        doc_ids = docs["doc_id"].to_numpy()[text_indices]
        return (
            Segments(anchors[run], doc_ids, starts - offsets[text_indices], symbols),
            doc_freqs[run],
        )

    def _segment_parcels(self, segments: Segments, source_partition: int) -> pa.Table:
        packed = pack_by_partition(
            embed_partition_ids(segments.anchor, self.address_count) >> 32,
            doc_id=segments.doc_id,
            start=segments.start.astype(np.int32),
            anchor=segments.anchor.astype(np.uint32),
            sender=np.full(len(segments.start), source_partition, np.int32),
            symbols=segments.symbols,
        )
        # Compress explicitly, since the shuffle codec barely shrinks such short text fragments.
        compressed = map(
            zstandard.ZstdCompressor(level=1).compress, packed["symbols"].to_pylist()
        )
        return packed.drop_columns("symbols").append_column(
            "symbols", pa.array(compressed, pa.binary())
        )

    def send(self, chunk: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Pack a chunk's shared segments for the shuffle, emitting in-chunk duplicates as spans."""
        source_partition = chunk["address"][0].as_py()
        spans = []

        def deduplicate(segments: Segments) -> np.ndarray:
            codes, min_doc_ids = segments.spellings()
            is_earliest = segments.doc_id == min_doc_ids[codes]
            duplicates = segments[~is_earliest]
            spans.append(
                _pack_spans(
                    source_partition,
                    duplicates.doc_id,
                    duplicates.start,
                    duplicates.end,
                )
            )
            return is_earliest

        segments, doc_freqs = self._shared_segments(
            read_unique_documents(chunk), shared_anchors
        )
        is_earliest = deduplicate(segments)
        is_hot = doc_freqs > self.hot_holders
        hot_windows = segments[is_earliest & is_hot].single_windows(self.window)
        to_shuffle = (
            segments[is_earliest & ~is_hot],
            hot_windows[deduplicate(hot_windows)],
        )
        tables = [
            *spans,
            *(self._segment_parcels(part, source_partition) for part in to_shuffle),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def match(self, partition: pa.Table) -> pa.Table:
        """Find the duplicate spans in one partition's segments, keyed by their source chunk."""
        resolved_spans = partition.select(
            ["address", "doc_id", "start", "end"]
        ).drop_null()
        partition = partition.drop_columns("end").drop_null()
        decompressed = map(
            zstandard.ZstdDecompressor().decompress, partition["symbols"].to_pylist()
        )
        segments = Segments(
            unpack_column(partition["anchor"], np.uint32),
            unpack_column(partition["doc_id"], np.int64),
            unpack_column(partition["start"], np.int32),
            np.frombuffer(b"".join(decompressed), np.uint8).reshape(
                -1, segment_width(self.window)
            ),
        )
        starts, ends = _find_duplicate_ranges(segments, self.window)
        source_partitions = unpack_column(partition["sender"], np.int32)
        spans = (
            source_partitions,
            segments.doc_id,
            segments.start + starts,
            segments.start + ends,
        )
        return pa.concat_tables(
            [resolved_spans, _pack_spans(*(column[starts < ends] for column in spans))]
        )

    def cut(self, chunk: pa.Table, spans: pa.Table) -> pa.Table:
        """Merge overlapping or adjacent spans and remove them from a chunk's documents."""
        docs = read_chunk_documents(chunk)
        doc_ids, (data, offsets) = docs["doc_id"].to_numpy(), to_byte_buffer(
            docs["text"]
        )
        sizes = np.diff(offsets)
        is_duplicate = docs["is_copy"].to_numpy() & (sizes >= self.window)

        # Use chunk-wide offsets with a gap after each document so spans never merge across documents.
        doc_starts = offsets + np.arange(len(offsets))
        base = doc_starts[
            np.searchsorted(doc_ids, unpack_column(spans["doc_id"], np.int64))
        ]
        starts = np.append(
            base + unpack_column(spans["start"], np.int32),
            doc_starts[:-1][is_duplicate],
        )
        ends = np.append(
            base + unpack_column(spans["end"], np.int32),
            doc_starts[1:][is_duplicate] - 1,
        )
        starts, ends = np.sort(starts), np.sort(ends)
        is_run_start = starts > np.append(-1, ends)[:-1]
        starts = starts[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]
        span_offsets = np.searchsorted(starts, doc_starts)
        base = np.repeat(doc_starts[:-1], np.diff(span_offsets))
        merged_spans = list(
            zip((starts - base).tolist(), (ends - base).tolist(), strict=True)
        )

        removed, kept = [], []
        for i in range(len(docs)):
            text = data[offsets[i] : offsets[i + 1]].data
            removed.append(merged_spans[span_offsets[i] : span_offsets[i + 1]])
            bounds = iter(
                [0, *(bound for span in removed[-1] for bound in span), len(text)]
            )
            kept.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds, bounds, strict=True)
                )
            )
        columns = {
            "spans": pa.array(removed, pa.list_(_SPAN_TYPE)),
            "kept": pa.array(kept, pa.binary()),
        }
        return pa.table({"doc_id": doc_ids, "n_bytes": sizes, **columns})


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    hot_holders: int = 20_000,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a smaller ``doc_id``.

    Returns one row per id: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end``, in bytes), the remaining bytes as ``kept``, and their decoded ``text``, in
    which a partially removed character is replaced with U+FFFD.

    Matches never cross document boundaries and are computed on the original input. Substrings
    repeated only within one document are kept, as are texts shorter than ``min_bytes``. Null texts
    are treated as empty, rows with a null id are dropped, duplicate ids keep their maximum text,
    and other columns are ignored. An anchor in more than ``hot_holders`` documents is treated as a
    hot key; neither this threshold nor ``chunk_bytes`` affects the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    chunks = Chunks.of(docs, chunk_bytes)
    finder = _RepeatFinder(min_bytes, hot_holders, chunks.count)
    shared_anchors = chunks.shared_keys(finder.anchors_of)
    candidates = chunks.receive(
        shared_anchors,
        lambda chunk, keys: finder.send(chunk, keys),
        _SEGMENTS_OR_SPANS_SCHEMA,
    )
    spans = candidates.groupBy("address").applyInArrow(
        lambda partition: finder.match(partition), _SPANS_SCHEMA
    )
    result = chunks.receive(
        spans,
        lambda chunk, chunk_spans: finder.cut(chunk, chunk_spans),
        "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary",
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
