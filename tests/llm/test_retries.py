"""Tests for task retries: each Python task fails once after emitting rows, as on executor loss."""

from pathlib import Path

import pytest
from pyspark import TaskContext

import corpus_pipeline
from ridegauge.llm import jobs
from ridegauge.llm.common import tasks
from tests.llm.corpus import mutate_text, generate_text, table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    article = generate_text(200, "article")
    passage = generate_text(60, "passage")
    question = generate_text(30, "question")
    texts = [
        article,
        article,
        mutate_text(article, 1, "near copy"),
        f"{generate_text(40, 0)} {question}",
    ]
    texts += [f"{generate_text(80, seed)} {passage}" for seed in range(1, 5)]
    table(spark, enumerate(texts)).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, question)], "item_id long, text string")
    benchmark_df.coalesce(1).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def fail_first_attempts(monkeypatch, marker_file: Path) -> None:
    original_slices = tasks.slices

    def failing_slices(*args, **kwargs):
        for batch in original_slices(*args, **kwargs):
            yield batch
            if (
                task_context := TaskContext.get()
            ) and task_context.attemptNumber() == 0:
                marker_file.touch()
                raise OSError("a failure made up for the test")

    monkeypatch.setattr(tasks, "slices", failing_slices)


@pytest.mark.parametrize("job", [jobs.repeated_passages, corpus_pipeline.run])
def test_task_retries_do_not_change_results(spark, folder, tmp_path, monkeypatch, job):
    baseline = sorted(job(spark, folder).collect())
    fail_first_attempts(monkeypatch, tmp_path / "failed")
    assert sorted(job(spark, folder).collect()) == baseline != []
    assert (tmp_path / "failed").exists()


def test_task_retries_write_same_records_and_leave_no_temp_files(
    spark, folder, tmp_path, monkeypatch
):
    def write_records(name: str) -> tuple[list, bytes]:
        digests = jobs.token_record_digests(
            spark, folder, f"{tmp_path}/{name}"
        ).collect()
        paths = sorted((tmp_path / name / "records").iterdir())
        return sorted(digests), b"".join(path.read_bytes() for path in paths)

    baseline = write_records("undisturbed")
    fail_first_attempts(monkeypatch, tmp_path / "failed")
    assert write_records("retried") == baseline
    assert (tmp_path / "failed").exists()
