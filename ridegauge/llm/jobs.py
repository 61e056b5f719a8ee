"""Jobs that run each corpus operator on a data directory.

Each job returns one row per document, page or conversation.
"""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.llm import (
    conversation_repair,
    decontamination,
    language_id,
    line_dedup,
    main_text,
    near_dedup,
    passage_dedup,
    periodic_runs,
    pieces,
    pseudonyms,
    quality,
    sharding,
    token_records,
)
from ridegauge.runtime import repartition_small_scan, resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
NUM_SHARDS = 24

PSEUDONYM_KEY_SETTING = "spark.ridegauge.llm.pseudonymSecret"
DEMO_PSEUDONYM_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_record_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as indexed records, then read them back and checksum each document."""
    records_dir = resolve_output_folder(spark, output_dir)
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    documents_df = read_table(spark, data_dir, "documents")
    token_records.write_token_records(
        documents_df, records_dir, tokenizer_path, EOS_TOKEN_ID, by_word=True
    )
    records_df = token_records.read_token_records(spark, records_dir, packed=True)
    return records_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text as SentencePiece ids and report whether it round-trips."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    encoded_df = pieces.encode_pieces(
        _read_documents(spark, data_dir).select("doc_id", "text"), model_path
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def pseudonymized_texts(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace PII in each text with format-preserving pseudonyms.

    ``key`` defaults to the ``spark.ridegauge.llm.pseudonymSecret`` setting. If neither is set, the
    job warns and falls back to a publicly known demo key, which is only suitable for trial runs.
    """
    key = key or spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is unset, so anyone can reverse these pseudonyms"
        )
    pseudonymized_df = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"), key or DEMO_PSEUDONYM_KEY
    )
    n_replaced = F.size("pii_kinds").cast("long").alias("n_replaced")
    return pseudonymized_df.select("doc_id", "text", n_replaced, "pii_kinds")


def shard_places(
    spark: SparkSession,
    data_dir: str,
    shards: int = NUM_SHARDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle balanced by row count.

    If ``output_dir`` is given, the shards are written there and read back. It must not exist yet.
    """
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards
    )
    if output_dir:
        sharding.write_shards(sharded_df, output_dir)
        sharded_df = spark.read.schema(sharded_df.schema).parquet(output_dir)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, holding out one third of the documents from training.

    Rows with a null id are scored but excluded from training, and their ``held_out`` is null.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents_df = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = language_id.fit_languages(documents_df.filter(~F.col("held_out")))
    unlabelled_df = documents_df.select("doc_id", "held_out", "text")
    return language_id.identify_languages(unlabelled_df, model).drop("text")


def common_line_removals(
    spark: SparkSession, data_dir: str, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines across documents and return line counts and the remaining text's digest."""
    deduplicated_df = line_dedup.dedup_lines(
        _read_documents(spark, data_dir), min_documents=min_documents
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that appear in an earlier document."""
    documents_df = _read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated_df = passage_dedup.dedup_passages(documents_df, min_words)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_repeated", "n_removed", "removed_spans", "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and flag contaminated documents."""
    documents_df = _read_documents(spark, data_dir).select("doc_id", "text")
    overlap_df = decontamination.find_contamination(
        documents_df, read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    clusters_df = near_dedup.find_near_duplicates(
        _read_documents(spark, data_dir), percent
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_documents: int = 10
) -> DataFrame:
    """Compute quality metrics for each text and flag those kept after boilerplate removal."""
    documents_df = read_table(spark, data_dir, "documents")
    return quality.apply_quality_rules(
        documents_df, max_documents=max_documents
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_removed_lines", "n_removed_words", "depleted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text using the consensus DOM paths for its host."""
    pages_df = repartition_small_scan(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return main_text.extract_main_text(pages_df).drop("html")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's fault counts, minimum-cost edits and repaired turns."""
    return conversation_repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    )


def collapsed_texts(
    spark: SparkSession, data_dir: str, min_words: int = 12
) -> DataFrame:
    """List the consecutive repeats in each text and collapse each run to its first occurrence."""
    documents_df = _read_documents(spark, data_dir).select("doc_id", "text")
    return periodic_runs.collapse_runs(documents_df, min_words)
