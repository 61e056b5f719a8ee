import pyarrow.parquet as pq

import corpus_pipeline
from ridegauge.llm.__main__ import JOBS, main
from tests.llm.corpus import generate_text, table


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == {job.__name__ for job in JOBS}
        and len(descriptions) == 13
    )


def test_shard_job_respects_cli_options(spark, tmp_path):
    texts = [generate_text(5, i) for i in range(9)]
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    options = (
        "--shards",
        "3",
        "--output-dir",
        f"{tmp_path}/shards",
        "--save",
        f"{tmp_path}/places",
    )
    main(["run", "shard_places", "--data-dir", str(tmp_path), *options])

    assignments = pq.read_table(tmp_path / "places").to_pylist()
    shards = [
        pq.read_table(tmp_path / f"shards/shard={n}")["text"].to_pylist()
        for n in range(3)
    ]
    actual = {row["doc_id"]: shards[row["shard"]][row["slot"]] for row in assignments}
    assert actual == dict(enumerate(texts))


def test_pipeline_writes_output_and_reports_counts(spark, data_root, tmp_path, capsys):
    data_dir = data_root / "sf0.001"
    corpus_pipeline.main(
        ["--data-dir", str(data_dir), "--output-dir", f"{tmp_path}/encoded"]
    )
    token_counts = pq.read_table(tmp_path / "encoded")["n_tokens"].to_pylist()
    assert 0 < len(token_counts) < len(pq.read_table(data_dir / "documents.parquet"))
    assert (
        f"|{len(token_counts)}|{sum(token_counts)}|"
        in capsys.readouterr().out.replace(" ", "")
    )
