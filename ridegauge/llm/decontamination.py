"""Detect benchmark contamination in training texts using a broadcast hash set of test n-grams."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.common import arrays, tasks
from ridegauge.llm.common.words import SPANS_SCHEMA, TokenizedTexts
from ridegauge.runtime import SessionLimit, checkpoint

WINDOW_SET_BYTES = SessionLimit("spark.ridegauge.llm.windowSetBytes", 128 * 1024 * 1024)

# All non-alphanumeric ASCII characters are word separators.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Worker memory overhead per window, excluding its text.
_ENTRY_BYTES = 200
_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>"
)


def _normalize_windows(
    words: TokenizedTexts, starts: np.ndarray, widths: np.ndarray
) -> pa.Array:
    """Return each window's words, lowercased and joined by single spaces."""
    window_words = words.folded.take(arrays.concat_ranges(starts, widths)).cast(
        pa.binary()
    )
    return pc.binary_join(
        arrays.to_list_array(window_words, arrays.sizes_to_offsets(widths)), b" "
    )


def benchmark_windows(benchmark_df: DataFrame, width: int) -> DataFrame:
    """Return distinct ``(window, item_id)`` pairs. An item under ``width`` words is one window."""

    def extract_windows(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"], SEPARATORS)
        window_counts = np.maximum(
            words.counts - width + 1, np.minimum(words.counts, 1)
        )
        starts = arrays.concat_ranges(words.bounds[:-1], window_counts)
        row_indices = words.owners[starts]
        windows = _normalize_windows(
            words, starts, np.minimum(words.counts[row_indices], width)
        )
        return [windows, batch["item_id"].take(row_indices)]

    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text").toDF(
        "item_id", "text"
    )
    return tasks.map_slices(
        items_df, extract_windows, "window binary, item_id string"
    ).distinct()


class WindowSet:
    """Index of benchmark windows. Finds candidates by width and hash, then verifies their text."""

    def __init__(self, windows: pa.Table):
        self._items = defaultdict(list)
        for window, item_id in zip(*(column.to_pylist() for column in windows.columns)):
            self._items[window].append(item_id)
        hashes = defaultdict(list)
        for batch in tasks.slices(windows.to_batches(), "window"):
            words = TokenizedTexts(batch["window"], SEPARATORS)
            for width in np.unique(words.counts).tolist():
                hashes[width].append(
                    words.hashes(words.bounds[:-1][words.counts == width], width)
                )
        self._hashes = {
            width: pd.Index(np.unique(np.concatenate(chunks)))
            for width, chunks in hashes.items()
        }

    def occurrences(self, words: TokenizedTexts) -> Iterator[tuple[int, int, bytes]]:
        """Yield the start word index, width and normalized text of each window match."""
        for width, hash_index in self._hashes.items():
            starts = words.window_starts(width)
            starts = starts[hash_index.get_indexer(words.hashes(starts, width)) >= 0]
            candidates = _normalize_windows(
                words, starts, np.full(len(starts), width)
            ).to_pylist()
            for start, window in zip(starts.tolist(), candidates):
                if window in self._items:
                    yield start, width, window

    def items_of(self, windows: set[bytes]) -> set[str]:
        return {item for window in windows for item in self._items[window]} - {None}


def _accumulate_hits(documents_df: DataFrame, window_set: Broadcast) -> DataFrame:
    """Merge the hits from one window set into each document's existing hits."""

    def scan(texts: pa.Array, spans: pa.ListArray, item_ids: pa.ListArray) -> list:
        words = TokenizedTexts(texts, SEPARATORS)
        hit_mask = words.marked(spans)
        ids_by_row = item_ids.to_pylist()
        windows_by_row = defaultdict(set)
        for start, width, window in window_set.value.occurrences(words):
            hit_mask[start : start + width] = True
            windows_by_row[words.owners[start]].add(window)
        for row, windows in windows_by_row.items():
            ids_by_row[row] = sorted(
                window_set.value.items_of(windows).union(ids_by_row[row])
            )
        return [words.counts, words.count(hit_mask), words.spans(hit_mask), ids_by_row]

    return tasks.annotate(
        documents_df, ["text", "hit_spans", "item_ids"], scan, _HITS_SCHEMA
    )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    Words are sequences of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A window
    is an n-gram of ``width`` words from a ``benchmark_df`` item ``(item_id, text)``, or the entire
    item if it is shorter. Every word inside a matching window is a hit. A document is contaminated
    if it has hits and they make up at least ``min_percent`` percent of its words. ``item_ids``
    lists the items with a matching window, sorted as strings.

    Documents are not shuffled. The size of the windows is estimated before broadcasting; above
    ``spark.ridegauge.llm.windowSetBytes`` they are split into blocks, with one scan per block.

    Each row is evaluated independently, regardless of its id. Texts that are null or have no words
    produce no hits (documents) or windows (items). Item ids are deduplicated. An item with a null
    id still produces hits but is omitted from ``item_ids``.
    """
    spark = documents_df.sparkSession
    windows_df = checkpoint(benchmark_windows(benchmark_df, width))
    estimated_bytes = (
        windows_df.agg(F.sum(F.length("window") + _ENTRY_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(estimated_bytes / WINDOW_SET_BYTES.value(spark))

    empty_hit_cols = {
        "hit_spans": F.array().cast(SPANS_SCHEMA),
        "item_ids": F.array().cast("array<string>"),
    }
    scanned_df = documents_df.withColumns(empty_hit_cols)
    for block_id in range(num_blocks):
        block_df = windows_df.where(
            F.pmod(F.xxhash64("window", "item_id"), num_blocks) == block_id
        )
        window_set = tasks.share(spark, WindowSet(block_df.toArrow()))
        scanned_df = _accumulate_hits(
            checkpoint(scanned_df) if block_id else scanned_df, window_set
        )

    hit_count = F.col("n_hit")
    is_contaminated = (hit_count > 0) & (
        100 * hit_count >= min_percent * F.col("n_words")
    )
    return scanned_df.withColumn("contaminated", is_contaminated)


def remove_hit_spans(scanned_df: DataFrame) -> DataFrame:
    """Remove :func:`find_contamination` hits from ``text``, keeping surrounding separators."""

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
        words = TokenizedTexts(texts, SEPARATORS)
        return [words.without(words.marked(spans))]

    return tasks.annotate(
        scanned_df, ["text", "hit_spans"], remove_spans, "text string"
    )
