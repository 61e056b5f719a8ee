"""Pipeline stages that turn raw documents into token ids, and a runner that chains them.

A stage takes the Spark session, the previous stage's output and the data directory. All but the
last return only ``DOCUMENT_COLUMNS``. Empty input produces empty output, and texts of any length
are processed in full. Duplicate rows are treated identically unless a stage documents otherwise.
"""

import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.llm import (
    decontamination,
    jobs,
    language_id,
    line_dedup,
    near_dedup,
    pieces,
)
from ridegauge.llm.common.scratch import Scratch
from ridegauge.runtime import repartition_small_scan, resolve_output_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A language must be more likely than all others combined, and its model must compress the text.
MIN_LANGUAGE_SCORE = 0.5
MAX_BITS_PER_BYTE = 8.0


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs.select(*DOCUMENT_COLUMNS))


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language_id.LanguageModel | None = None,
) -> DataFrame:
    """Keep texts in a language known to ``model``, which by default is fitted on ``docs``.

    Null texts and texts without letters are dropped, and labels are unchanged. If the model has no
    languages, such as when no document is labeled, the stage warns and keeps all other texts.
    """
    docs = _prepare_documents(docs)
    model = model or language_id.fit_languages(docs)
    if model.counts.isEmpty():
        warnings.warn(
            "no text has a language label, so none is dropped for its language"
        )
        return docs.filter(F.col("text").rlike(language_id.LETTER))
    scored = language_id.identify_languages(docs, model)
    is_known = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    return scored.filter(is_known).select(*DOCUMENT_COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each common line in only one document and update ``n_chars``. No rows are dropped."""
    deduplicated = line_dedup.dedup_lines(_prepare_documents(docs))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduplicated.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of any duplicate rows.

    Texts without words and rows with a null id belong to no cluster and are kept.
    """
    flagged = near_dedup.find_near_duplicates(_prepare_documents(docs), distinct=True)
    return flagged.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the benchmark. Null texts are kept."""
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    flagged = decontamination.find_contamination(_prepare_documents(docs), benchmark)
    return flagged.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, with a round-trip check. Null yields no ids.

    ``is_blank`` flags whitespace-only texts, such as those emptied by line deduplication.
    """
    encoded = pieces.encode_pieces(
        _prepare_documents(docs), jobs.tokenizer_file(jobs.PIECE_MODEL)
    )
    is_blank = ~F.coalesce("text", F.lit("")).rlike(r"\S")
    return encoded.withColumn("is_blank", is_blank).drop("text")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    sf_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result as Parquet.

    The final result is written to ``output_dir``, which must not already exist, or by default to
    the shared folder.
    """
    output_path = resolve_output_folder(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = stages
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
