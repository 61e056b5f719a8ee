"""Quality rules in pure Spark SQL: per-document text metrics and per-host boilerplate removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.logic import let
from ridegauge.llm.common import frames
from ridegauge.llm.common.frames import DOCUMENT_KEYS
from ridegauge.llm.common.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


def with_text_metrics(
    documents: DataFrame, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add per-document text metrics (all 0 for null or empty text) and a ``base_failed`` flag.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated 5-gram). A document fails if it has too few words or too many repeats.
    """
    text = F.coalesce("text", F.lit(""))
    non_blank_lines = F.filter(
        frames.split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
            let(non_blank_lines, _count_duplicates).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    metrics_col = frames.temp_column_name()
    df = documents.withColumn(
        metrics_col,
        let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics),
    )
    metrics = {
        name: df[metrics_col][name].cast("long")
        for name in df.schema[metrics_col].dataType.names
    }
    too_short = metrics["n_words"] < min_words
    too_repetitive = (
        100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
    )
    return df.withColumns(metrics | {"base_failed": too_short | too_repetitive}).drop(
        metrics_col
    )


def _count_duplicates(elements: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(elements) - F.size(F.array_distinct(elements))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams in O(n log n), by sorting their 64-bit hashes."""

    def find_repeat_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (prev_entry["window"] == entry["window"]) | (
                next_entry["window"] == entry["window"]
            )

        return F.sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_non_overlapping), F.lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(ngram_hashes: Column) -> Column:
        entries = F.transform(
            ngram_hashes, lambda h, i: F.struct(h.alias("window"), i.alias("start"))
        )
        total = let(let(F.sort_array(entries), find_repeat_starts), count_covered_words)
        return F.when(_count_duplicates(ngram_hashes) > 0, total).otherwise(0)

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))

    ngram_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_ngram
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngram_hashes, count_from_hashes)
    ).otherwise(0)


def _normalize_line(line: Column) -> Column:
    """Lowercase, collapse whitespace and replace numbers with 0, so templates with dates match."""
    collapsed = F.regexp_replace(F.lower(line), r"\s{2,}|[\x09-\x0D]", " ")
    return F.trim(F.regexp_replace(collapsed, "[0-9]+", "0"))


def _find_boilerplate_lines(
    documents: DataFrame, host: str, max_documents: int
) -> DataFrame:
    """Return each document's boilerplate line ``numbers`` and their total word count."""
    host_hash = F.xxhash64(F.col(host), F.col(host).isNull()).alias("host")
    texts = frames.select_keyed_documents(documents, host_hash)
    normalized = F.transform(frames.split_lines(F.col("text")), _normalize_line)
    lines = texts.select(
        *DOCUMENT_KEYS, "host", F.posexplode(normalized).alias("number", "line")
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    hashed_lines = lines.filter(F.col("line") != "").withColumns(
        {"line": F.xxhash64("line"), "n_words": n_spaces + 1}
    )
    with Scratch(documents.sparkSession) as scratch:
        is_boilerplate = F.count_distinct("doc_id") > max_documents
        boilerplate = frames.with_group_aggregates(
            scratch.save(hashed_lines), ["host", "line"], is_boilerplate
        )
        return scratch.keep(
            boilerplate.select(*DOCUMENT_KEYS, "number", "n_words")
            .distinct()
            .groupBy(*DOCUMENT_KEYS)
            .agg(
                F.collect_list("number").alias("numbers"),
                F.sum("n_words").alias("n_words"),
            )
        )


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    max_documents: int = 10,
    min_words: int = 10,
    min_remaining_percent: int = 30,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and flag low-quality documents.

    A line is boilerplate if it occurs in more than ``max_documents`` distinct documents of one
    ``host``, ignoring case, whitespace and numeric values. Blank lines are never boilerplate.
    Besides the metrics of the original text (see :func:`with_text_metrics`), this adds
    ``n_removed_lines``, ``n_removed_words``, ``depleted`` and ``kept``. A document is ``depleted``
    if the removal leaves it under ``min_words`` words or ``min_remaining_percent`` of its words. It
    is ``kept`` unless it is ``depleted`` or ``base_failed``.

    Null and empty texts fail the word count check. Null hosts form one group. Rows that share an
    id count as one document. Rows with a null id are evaluated on their text metrics only.
    """
    boilerplate = _find_boilerplate_lines(documents, host, max_documents)

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_removed = F.coalesce(result["n_words"], F.lit(0))
        n_remaining = F.col("n_words") - n_removed
        below_min_percent = 100 * n_remaining < min_remaining_percent * F.col("n_words")
        is_depleted = (n_removed > 0) & ((n_remaining < min_words) | below_min_percent)
        return {
            "text": frames.remove_lines(F.col("text"), result["numbers"]),
            "n_removed_lines": F.coalesce(
                F.array_size(result["numbers"]), F.lit(0)
            ).cast("long"),
            "n_removed_words": n_removed,
            "depleted": is_depleted,
            "kept": ~F.col("base_failed") & ~is_depleted,
        }

    metrics_df = with_text_metrics(documents, min_words, max_repeat_percent)
    return frames.join_document_results(metrics_df, boilerplate, build_output_columns)
