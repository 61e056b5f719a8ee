"""Deduplicate lines shared by many documents, keeping each in only one document."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.common import frames
from ridegauge.llm.common.frames import DOCUMENT_KEYS
from ridegauge.llm.common.scratch import Scratch, freeing_shuffles
from ridegauge.llm.line_index import LineIndex
from ridegauge.operators.joins import union_all


def hash_lines(documents: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return the document keys, line ``number`` and 128-bit hash of each normalised line.

    Lines shorter than ``min_chars`` after trimming are skipped.
    """
    lines = F.posexplode(frames.split_lines(F.col("text"))).alias("number", "line")
    stripped = F.btrim("line", F.lit(string.whitespace))
    dedup_key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return (
        frames.select_keyed_documents(documents)
        .select(*DOCUMENT_KEYS, lines)
        .filter(F.length(stripped) >= min_chars)
        .select(*DOCUMENT_KEYS, "number", F.unhex(F.md5(dedup_key)).alias("line_hash"))
    )


def dedup_lines(
    documents: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    fanout: int = 3,
) -> DataFrame:
    """Drop common lines from ``text``, and add ``n_lines`` (before dropping) and ``n_dropped``.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key
    has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents, its
    lines are removed from all of them except the one with the largest id.

    Documents are added to a :class:`LineIndex` in ``batches`` id ranges, in descending order. Each
    batch's anti-join returns the one document that retains each new key; occurrences in any other
    document are duplicates. The result is independent of ``batches`` and the index's ``fanout``.

    A null or empty text counts as one empty line and is left unchanged. Rows without an id are
    also left unchanged, and their lines are ignored when finding duplicates. Rows that share an id
    are treated as one document.
    """
    spark = documents.sparkSession
    boundaries = frames.compute_id_boundaries(documents, batches)
    batch = len(boundaries) - frames.count_boundaries_below(F.col("doc_id"), boundaries)
    with Scratch(spark) as scratch:
        lines = scratch.save(
            hash_lines(documents, min_chars).withColumn("batch", batch), "batch"
        )
        with LineIndex(spark, scratch.new_path(), fanout) as index, freeing_shuffles(
            spark
        ):
            canonical_lines = union_all(
                index.add(batch_id, lines.filter(F.col("batch") == batch_id))
                for batch_id in range(len(boundaries) + 1)
            )
        duplicates = scratch.save(_find_duplicate_lines(lines, canonical_lines))
        is_common = F.count_distinct("doc_id") + 1 >= min_documents
        return _remove_dropped_lines(
            documents,
            frames.with_group_aggregates(duplicates, ["line_hash"], is_common),
            scratch,
        )


def dedup_batch(
    documents: DataFrame, index: LineIndex, batch_id: int, min_chars: int = 20
) -> DataFrame:
    """Deduplicate one batch of a growing corpus; the incremental form of :func:`dedup_lines`.

    Earlier batches are immutable and are not reread, so there is no frequency threshold: a key is
    kept only in the first batch that contains it, in the document with the largest id. Retrying a
    batch after an interruption gives the same result. Null or empty texts and null or duplicate
    ids are handled as in :func:`dedup_lines`.
    """
    with Scratch(documents.sparkSession) as scratch:
        lines = scratch.save(hash_lines(documents, min_chars))
        return _remove_dropped_lines(
            documents, _find_duplicate_lines(lines, index.add(batch_id, lines)), scratch
        )


def _find_duplicate_lines(lines: DataFrame, canonical_lines: DataFrame) -> DataFrame:
    return lines.join(canonical_lines, ["line_hash", "doc_id"], "left_anti")


def _remove_dropped_lines(
    documents: DataFrame, dropped: DataFrame, scratch: Scratch
) -> DataFrame:
    dropped_by_doc = dropped.groupBy(*DOCUMENT_KEYS).agg(
        F.collect_set("number").alias("numbers")
    )
    return frames.join_document_results(
        documents,
        scratch.keep(dropped_by_doc),
        lambda result: {
            "text": frames.remove_lines(F.col("text"), result["numbers"]),
            "n_lines": F.size(frames.split_lines(F.col("text"))).cast("long"),
            "n_dropped": F.coalesce(F.array_size(result["numbers"]), F.lit(0)).cast(
                "long"
            ),
        },
    )
