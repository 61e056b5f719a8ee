"""Detect near-duplicate documents with fast similarity sketches, verified on full shingle sets.

The sketch follows Dahlgaard, Knudsen and Thorup (2017). It costs about one hash per shingle, yet
estimates similarity as reliably as MinHash with a separate hash function per coordinate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.common import arrays, frames, tasks
from ridegauge.llm.common.scratch import Scratch
from ridegauge.llm.common.similarity import Banding, find_similar_components
from ridegauge.llm.common.words import HashSets, TokenizedTexts

_EMPTY_BIN = np.iinfo(np.uint64).max
_SKETCH_SCHEMA = (
    "item long, text_hash long, n_shingles long, digest binary, bands array<long>"
)


def fast_sketches(sets: HashSets, bins: int, seed: int) -> np.ndarray:
    """Compute a sketch of ``bins`` coordinates for each non-empty set, one row per set.

    In each of the first ``bins`` rounds, every element is hashed to a bin and a value. Each bin
    keeps its minimum value and earlier rounds take precedence, so a sketch is complete once all its
    bins are filled. Another ``bins`` rounds assign all elements to each bin in turn, which
    guarantees that no bin stays empty.
    """
    sketches = np.full((len(sets.bounds) - 1, bins), _EMPTY_BIN, np.uint64)
    elements = sets.values
    sizes = sets.sizes()
    pending = np.arange(len(sketches))
    for round_index, key in enumerate(arrays.random_keys(seed, 2 * bins)):
        hashes = arrays.mix64(elements ^ key)
        hashed_bins = (hashes >> np.uint64(40)).astype(np.int64) * bins >> 24
        bin_indices = hashed_bins if round_index < bins else round_index - bins
        values = hashes & np.uint64(2**40 - 1) | np.uint64(round_index << 40)
        np.minimum.at(
            sketches.reshape(-1), np.repeat(pending * bins, sizes) + bin_indices, values
        )
        has_empty_bin = (sketches[pending] == _EMPTY_BIN).any(axis=1)
        if not has_empty_bin.any():
            break
        elements = elements[np.repeat(has_empty_bin, sizes)]
        sizes = sizes[has_empty_bin]
        pending = pending[has_empty_bin]
    return sketches


def find_near_duplicates(
    documents: DataFrame,
    percent: int = 85,
    shingle_words: int = 5,
    bins: int = 192,
    miss: float = 1e-6,
    seed: int = 42,
    distinct: bool = False,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each document is represented by the
    set of its 64-bit shingle hashes; a text shorter than ``shingle_words`` forms a single shingle.
    Two documents are connected if the Jaccard similarity of their full sets is at least
    ``percent``. The LSH bands are tuned for a false negative rate of ``miss`` at exactly that
    threshold, using at most ``bins`` bins.

    A text that is null or has no words has no shingles and matches nothing. Otherwise, rows that
    share an id are treated as one document in one component. Rows with identical id and text are
    all returned, unless ``distinct`` is set to deduplicate them. Rows without an id are excluded
    from matching: they are kept, with a shingle count of 0 and a null component.
    """
    banding = Banding.tuned(percent, shingle_words, bins, miss)
    texts = frames.select_keyed_documents(documents).withColumnRenamed("doc_id", "item")

    def sketch_batch(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        non_empty = np.flatnonzero(words.counts)
        sets = words.shingle_sets(
            words.bounds[non_empty], words.counts[non_empty], shingle_words
        )
        bands = banding.keys(fast_sketches(sets, banding.coordinates, seed))
        doc_keys = batch.select(["item", "text_hash"]).take(non_empty)
        return [*doc_keys.columns, sets.sizes(), sets.digests(), bands]

    def fetch_texts(items: DataFrame) -> DataFrame:
        has_word = F.col("text").rlike(r"[^\x20\x09-\x0D]")
        return (
            texts.select("item", "text")
            .join(items, "item", "left_semi")
            .filter(has_word)
        )

    with Scratch(documents.sparkSession) as scratch:
        sketches = scratch.save(tasks.map_slices(texts, sketch_batch, _SKETCH_SCHEMA))
        components = find_similar_components(sketches, fetch_texts, banding, scratch)
        shingle_counts = sketches.select("item", "text_hash", "n_shingles")
        results = shingle_counts.join(components, "item", "left").distinct()
        results = scratch.keep(results.withColumnRenamed("item", "doc_id"))

    return frames.join_document_results(
        documents,
        results,
        lambda result: {
            "n_shingles": F.coalesce(result["n_shingles"], F.lit(0)),
            "component_id": F.coalesce(
                result["component"], F.col("doc_id").cast("long")
            ),
            "kept": result["component"].isNull(),
        },
        distinct,
    )
