"""Detect and collapse periodic runs (tandem repeats) left by looping generators and scrapers.

Under either the word ordering or its inverse, every run has a period that is the longest Lyndon
word at its position (Bannai et al., 2017). That Lyndon root ends where the next smaller suffix
begins. This gives two candidates per word, each extended in both directions in constant time
using suffix trees of the text and its reverse. There is no limit on the period length.
"""

import re
from collections.abc import Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.common import arrays, tasks
from ridegauge.llm.suffix_trees import (
    TERMINATOR,
    LongestCommonExtensionIndex,
    RangeMinimumQuery,
)

RUN_FIELDS = ("start", "length", "period")

_RUNS_SCHEMA = "array<struct<start:long,length:long,period:long>>"
_RESULT_SCHEMA = f"text string, n_words long, n_dropped long, runs {_RUNS_SCHEMA}"
_SPACED_WORD = re.compile(rb"\s*\S+")


def find_runs(texts: Sequence[list[bytes]], min_words: int) -> np.ndarray:
    """Return runs as sorted (text index, start, period, length) rows, measured in words."""
    sizes = [len(words) + 1 for words in texts]
    offsets = arrays.sizes_to_offsets(sizes)
    row_indices = np.repeat(np.arange(len(texts)), sizes)
    forward = LongestCommonExtensionIndex([[*words, TERMINATOR] for words in texts])
    backward = LongestCommonExtensionIndex(
        [[*reversed(words), TERMINATOR] for words in texts], ordered=False
    )
    text_starts = offsets[row_indices]
    text_ends = offsets[row_indices + 1] - 1
    # Map each position to the start of its preceding words in the reversed text.
    reversed_positions = text_starts + text_ends - np.arange(len(row_indices))

    runs = []
    for ranks in (forward.ranks, -forward.ranks):
        ends = RangeMinimumQuery(ranks, max(sizes)).next_smaller()
        roots = np.flatnonzero(ends <= text_ends)
        ends = ends[roots]
        periods = ends - roots
        left_extensions = backward.common(
            reversed_positions[roots], reversed_positions[ends]
        )
        lengths = left_extensions + periods + forward.common(roots, ends)
        run_indices = np.flatnonzero(lengths >= np.maximum(2 * periods, min_words))
        roots = roots[run_indices]
        starts = roots - left_extensions[run_indices] - text_starts[roots]
        runs.append(
            np.column_stack(
                [row_indices[roots], starts, periods[run_indices], lengths[run_indices]]
            )
        )
    return np.unique(np.concatenate(runs), axis=0)


def collapse_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """List each text's ``runs``, and remove all but the first period of each from ``text``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    repetition of at least ``min_words`` words that contains its smallest ``period`` at least twice.
    Runs may overlap and are sorted by ``start``, then period. Adds ``n_words`` (before removal) and
    ``n_dropped``. Words are removed with their leading whitespace; everything else is preserved.

    Rows are processed independently, regardless of id, with no shuffle. Null and empty texts are
    kept, with no runs. A task holds an entire text and its suffix trees in memory: about 500 bytes
    per word for prose, and 900 for a single repeated word.
    """

    def collapse(column: pa.Array) -> list:
        texts = column.cast(pa.large_binary()).to_pylist()
        words = [(text or b"").split() for text in texts]
        row_indices, starts, periods, lengths = find_runs(words, min_words).T
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        n_dropped = np.zeros(len(texts), np.int64)
        drop_starts = starts + periods
        drop_ends = starts + lengths
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            if start < end:
                drop_mask = arrays.coverage_mask(
                    drop_starts[start:end], drop_ends[start:end], len(words[row])
                )
                texts[row], n_dropped[row] = (
                    _remove_words(texts[row], drop_mask),
                    drop_mask.sum(),
                )
        runs = pa.StructArray.from_arrays([starts, lengths, periods], RUN_FIELDS)
        collapsed_texts = pa.array(texts, pa.large_binary()).view(pa.large_string())
        return [
            collapsed_texts,
            list(map(len, words)),
            n_dropped,
            arrays.to_list_array(runs, offsets),
        ]

    return tasks.annotate(documents, ["text"], collapse, _RESULT_SCHEMA)


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize each :func:`collapse_runs` row with ``n_runs``, the longest run and two digests.

    Ties for the longest run go to the first; its four columns are null if there are no runs. The
    digests hash one ``start,length,period`` line per run, and the remaining words joined by single
    spaces.
    """

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", *(run[name] for name in RUN_FIELDS)), F.lit("\n")
        )

    lengths = F.col("runs.length")
    longest = F.get(
        "runs", F.array_position(lengths, F.array_max(lengths)).cast("int") - 1
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r]\s*| \s+", " "
    )
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(F.trim(normalized_text), 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def _remove_words(text: bytes, drop_mask: np.ndarray) -> bytes:
    stripped = text.rstrip()
    return (
        b"".join(compress(_SPACED_WORD.findall(stripped), ~drop_mask))
        + text[len(stripped) :]
    )
