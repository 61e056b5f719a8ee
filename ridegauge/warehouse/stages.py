"""Resumable job stages. A restart skips completed stages whose inputs are unchanged."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from ridegauge.sources import files


def validate_output_folder(output_dir: str, data_dir: str) -> None:
    if output_dir == str(data_dir).rstrip("/"):
        raise ValueError(
            "the output needs its own folder, or it could overwrite the input"
        )


def is_stage_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the stage that writes to ``path`` has completed, regardless of its inputs."""
    return bool(files.read_text_file(spark, f"{path}/_inputs"))


def run_stage(
    spark: SparkSession, path: str, fingerprint: str, write: Callable[[str], object]
) -> None:
    """Call ``write(path)`` unless the stage already completed with the same input fingerprint."""
    marker_path = f"{path}/_inputs"
    if files.read_text_file(spark, marker_path) != fingerprint:
        files.write_text_file(spark, marker_path, "")
        write(path)
        files.write_text_file(spark, marker_path, fingerprint)
