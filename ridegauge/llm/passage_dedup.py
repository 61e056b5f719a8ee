"""Passage-level deduplication with MinHash LSH, keeping each duplicate passage in one document.

Candidate paragraph pairs share a band of their MinHash signatures. They are verified by exact
Jaccard similarity and clustered into connected components. Paragraph similarity misses a passage
embedded in other text, so every sliding window of words also gets a band key: the minimum hash of
its n-grams. Identical windows always share this key, as do most adjacent ones, which keeps the
number of keys small. Only windows with colliding band keys are then compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.common import arrays, frames, tasks
from ridegauge.llm.common.frames import DOCUMENT_KEYS, with_group_aggregates
from ridegauge.llm.common.scratch import Scratch
from ridegauge.llm.common.similarity import Banding, find_similar_components
from ridegauge.llm.common.words import SPANS_SCHEMA, HashSets, TokenizedTexts

# N-gram size for window band keys; long enough that unrelated texts rarely share an n-gram.
WINDOW_NGRAM_WORDS = 12

_SKETCH_SCHEMA = """
    doc_id long, text_hash long,
    paragraphs array<struct<
        start:int, end:int, first_byte:int, n_bytes:int, digest:binary, bands:array<long>
    >>,
    stretches array<struct<band:long, content:long, start:int, end:int>>
"""
_RUNS_SCHEMA = (
    "doc_id long, text_hash long, band long, content long, start int, end int"
)
_RESULT_SCHEMA = f"text string, n_words long, n_repeated long, n_removed long, removed_spans {SPANS_SCHEMA}"


def dedup_passages(
    documents: DataFrame,
    min_words: int = 50,
    percent: int = 80,
    shingle_words: int = 5,
    hashes: int = 96,
    miss: float = 1e-3,
    seed: int = 42,
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the copy with the smallest document id.

    Words are split on ASCII whitespace, with A-Z lowercased, and paragraphs on line feeds.
    A passage has at least ``min_words`` words. It is either a paragraph connected to one in another
    document by Jaccard similarities of at least ``percent``, or any word sequence that appears
    verbatim in another document, even across paragraphs. LSH uses at most ``hashes`` hash
    functions, tuned to a false negative rate of ``miss`` for paragraph pairs at the threshold.

    Adds ``n_words`` (before removal), ``n_repeated`` (words in passages, including retained copies),
    ``n_removed`` and ``removed_spans`` (half-open word ranges). Whitespace around a removed span
    is preserved.

    Null, empty and short texts and rows with a null id are returned unchanged. Rows that share an
    id are treated as one document, and repeats within a document do not count as duplicates.
    """
    banding = Banding.tuned(percent, shingle_words, hashes, miss)
    texts = frames.select_keyed_documents(documents)
    with Scratch(documents.sparkSession) as scratch:
        sketches = scratch.save(_sketch_texts(texts, min_words, banding, seed))
        paragraphs = _find_similar_paragraphs(sketches, texts, banding, scratch)
        windows = _find_duplicate_windows(sketches, texts, min_words, scratch)
        span = F.struct("start", "end")
        duplicate_spans = scratch.keep(
            paragraphs.unionByName(windows)
            .groupBy(*DOCUMENT_KEYS)
            .agg(
                F.collect_list(F.when(F.col("removed"), span)).alias("removed"),
                F.collect_list(F.when(~F.col("removed"), span)).alias("staying"),
            )
        )

    def remove_passages(texts: pa.Array, span_lists: pa.StructArray) -> list:
        words = TokenizedTexts(texts)
        removed, retained = (words.marked(spans) for spans in span_lists.flatten())
        counts = words.counts, words.count(removed | retained), words.count(removed)
        return [words.without(removed), *counts, words.spans(removed)]

    joined = frames.join_document_results(
        documents, duplicate_spans, lambda spans: {"removed_spans": spans}
    )
    return tasks.annotate(
        joined, ["text", "removed_spans"], remove_passages, _RESULT_SCHEMA
    )


def compute_minhashes(sets: HashSets, hashes: int, seed: int) -> np.ndarray:
    """Compute the MinHash signature of each non-empty set, using ``hashes`` hash functions."""
    keys = arrays.random_keys(seed, hashes) | np.uint64(1)
    minima = [np.minimum.reduceat(sets.values * key, sets.bounds[:-1]) for key in keys]
    return np.stack(minima, axis=1)


def _has_multiple_documents() -> Column:
    return F.min("doc_id") < F.max("doc_id")


def _as_spans(occurrences: DataFrame) -> DataFrame:
    removed = (F.col("doc_id") > F.col("first")).alias("removed")
    return occurrences.select(*DOCUMENT_KEYS, "start", "end", removed)


def _find_shared_spans(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Return spans whose key is in multiple documents, flagged ``removed`` in all but the first."""
    return _as_spans(
        with_group_aggregates(
            occurrences, keys, _has_multiple_documents(), first=F.min("doc_id")
        )
    )


def _sketch_texts(
    texts: DataFrame, min_words: int, banding: Banding, seed: int
) -> DataFrame:
    """Return a row per ``paragraph`` with an ``item`` id; a text's first row has ``stretches``."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        sketches = _sketch_paragraphs(
            words, min_words, banding, seed
        ), _sketch_window_runs(words, min_words)
        return [*batch.select(DOCUMENT_KEYS).columns, *sketches]

    exploded = F.posexplode_outer("paragraphs").alias("number", "paragraph")
    paragraphs = tasks.map_slices(texts, sketch_batch, _SKETCH_SCHEMA).select(
        *DOCUMENT_KEYS, "stretches", exploded
    )
    first_row_runs = F.when(
        F.coalesce("number", F.lit(0)) == 0, F.col("stretches")
    ).alias("stretches")
    return paragraphs.select(
        *DOCUMENT_KEYS,
        F.monotonically_increasing_id().alias("item"),
        "paragraph",
        first_row_runs,
    )


def _group_by_text(
    words: TokenizedTexts, row_indices: np.ndarray, **fields
) -> pa.ListArray:
    """Group ``fields`` into one list of structs per text. ``row_indices`` must be sorted."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return arrays.to_list_array(
        structs, np.searchsorted(row_indices, np.arange(len(words.bounds)))
    )


def _sketch_paragraphs(
    words: TokenizedTexts, min_words: int, banding: Banding, seed: int
) -> pa.ListArray:
    """Return offsets, shingle digest and LSH bands for paragraphs of ``min_words`` or more."""
    newline_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.searchsorted(words.starts, newline_offsets)
    counts = np.diff(starts, append=len(words))
    starts = starts[counts >= min_words]
    counts = counts[counts >= min_words]
    shingle_sets = words.shingle_sets(starts, counts, banding.shingle_words)
    row_indices = words.owners[starts]
    return _group_by_text(
        words,
        row_indices,
        start=starts - words.bounds[row_indices],
        end=starts + counts - words.bounds[row_indices],
        first_byte=words.starts[starts] - words.byte_bounds[row_indices],
        n_bytes=words.ends[starts + counts - 1] - words.starts[starts],
        digest=pa.array(shingle_sets.digests(), pa.binary()),
        bands=banding.keys(compute_minhashes(shingle_sets, banding.coordinates, seed)),
    )


def _sketch_window_runs(words: TokenizedTexts, window_size: int) -> pa.ListArray:
    """Group consecutive windows with the same ``band`` into runs, and hash each run's words."""
    ngram_size = min(WINDOW_NGRAM_WORDS, window_size)
    ngram_hashes = words.hashes(
        np.arange(len(words) - ngram_size + 1), ngram_size
    ).view(np.int64)
    window_starts = words.window_starts(window_size)
    bands = _sliding_minima(ngram_hashes, window_size - ngram_size + 1)[window_starts]
    row_indices = words.owners[window_starts]
    run_offsets = np.flatnonzero(
        (np.diff(row_indices, prepend=-1) != 0) | (np.diff(bands, prepend=0) != 0)
    )
    starts = window_starts[run_offsets]
    row_indices = row_indices[run_offsets]
    sizes = np.diff(run_offsets, append=len(window_starts)) + window_size - 1
    return _group_by_text(
        words,
        row_indices,
        band=bands[run_offsets],
        content=words.hashes(starts, sizes).view(np.int64),
        start=starts - words.bounds[row_indices],
        end=starts + sizes - words.bounds[row_indices],
    )


def _find_similar_paragraphs(
    sketches: DataFrame, texts: DataFrame, banding: Banding, scratch: Scratch
) -> DataFrame:
    """Return the word spans of paragraphs whose connected component covers multiple documents."""
    paragraphs = sketches.select("item", *DOCUMENT_KEYS, "paragraph.*").filter(
        "start IS NOT NULL"
    )

    def fetch_texts(items: DataFrame) -> DataFrame:
        joined = paragraphs.join(items, "item", "left_semi").join(texts, DOCUMENT_KEYS)
        paragraph = (
            F.col("text").cast("binary").substr(F.col("first_byte"), F.col("n_bytes"))
        )
        return joined.select("item", paragraph.cast("string").alias("text"))

    components = find_similar_components(paragraphs, fetch_texts, banding, scratch)
    members = paragraphs.select("item", *DOCUMENT_KEYS, "start", "end").join(
        components, "item", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "item"))
    return _find_shared_spans(members, "component")


def _expand_to_windows(
    runs: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Expand window runs into one row per window, with the same columns."""

    def hash_windows(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        row_indices, flat_runs = arrays.unnest(batch["stretches"])
        bands, starts, ends = (field.to_numpy() for field in flat_runs.flatten())
        counts = ends - starts - window_size + 1
        starts = arrays.concat_ranges(starts, counts)
        row_indices = np.repeat(row_indices, counts)
        content_hashes = words.hashes(
            words.bounds[row_indices] + starts, window_size
        ).view(np.int64)
        key_columns = batch.select(DOCUMENT_KEYS).take(row_indices).columns
        return [
            *key_columns,
            np.repeat(bands, counts),
            content_hashes,
            starts,
            starts + window_size,
        ]

    distinct_runs = F.collect_set(F.struct("band", "start", "end")).alias("stretches")
    candidates = texts.join(frames.distinct_ids(runs, "doc_id"), "doc_id", "left_semi")
    joined = candidates.join(
        runs.groupBy(*DOCUMENT_KEYS).agg(distinct_runs), DOCUMENT_KEYS
    )
    return tasks.map_slices(joined, hash_windows, _RUNS_SCHEMA)


def _find_duplicate_windows(
    sketches: DataFrame, texts: DataFrame, window_size: int, scratch: Scratch
) -> DataFrame:
    """Return word spans that cover exactly the windows shared by multiple documents.

    Identical runs are matched as a whole. Only when a band contains differing runs, such as at
    passage boundaries, is the first copy of each expanded into individual windows.
    """
    runs = sketches.select(*DOCUMENT_KEYS, F.inline("stretches"))
    has_variants = F.min("content") < F.max("content")
    collisions = scratch.save(
        with_group_aggregates(
            runs, ["band"], _has_multiple_documents(), varied=has_variants
        )
    )
    keys = ["band", "content"]
    min_doc_id = F.min("doc_id")
    copies = scratch.save(
        with_group_aggregates(
            collisions, keys, first=min_doc_id, shared=_has_multiple_documents()
        )
    )
    variants = copies.filter(F.col("varied") & (F.col("doc_id") == F.col("first")))
    windows = scratch.save(_expand_to_windows(variants, texts, window_size))
    return _as_spans(copies.filter("shared")).unionByName(
        _find_shared_spans(windows, *keys)
    )


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
