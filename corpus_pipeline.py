"""From raw documents to token ids: language filter, deduplications, decontamination, encoding."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.llm import pipeline
from ridegauge.runtime import build_session

STAGES = [
    ("language_id", pipeline.keep_known_languages),
    ("line_dedup", pipeline.drop_common_lines),
    ("near_dedup", pipeline.drop_near_duplicates),
    ("decontamination", pipeline.drop_contaminated),
    ("sentencepiece", pipeline.encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output read from storage."""
    return pipeline.run_stages(spark, STAGES, sf_dir, output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output-dir", required=True, help="new folder for the encoded documents"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    encoded_df = run(build_session(args.master), args.data_dir, args.output_dir)
    encoded_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
