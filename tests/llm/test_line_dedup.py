import pyarrow.parquet as pq
import pytest

from ridegauge.llm.line_dedup import dedup_batch, dedup_lines
from ridegauge.llm.line_index import LineIndex, live_runs
from tests.llm.corpus import collect_by_doc_id, table

THRICE = "twenty code points é"
TWICE = "a line that only two documents have"
SHORT = "é" * 19


@pytest.mark.parametrize(("batches", "fanout"), [(1, 2), (6, 2)])
def test_common_line_is_retained_only_in_highest_doc_id(tight_spark, batches, fanout):
    texts = {
        1: f"{THRICE}\n{SHORT}\n{THRICE}\n",
        2: f"{TWICE}\n{TWICE}\n{SHORT}",
        3: " TWENTY code points é\r",
        4: f"{SHORT}\n{TWICE}",
        5: f"{THRICE}\n{THRICE}",
        6: THRICE.upper(),
    }
    docs_df = table(tight_spark, [*texts.items(), (2, texts[2])])
    actual = collect_by_doc_id(dedup_lines(docs_df, batches=batches, fanout=fanout))
    assert {doc_id: row.text for doc_id, row in actual.items()} == texts | {
        1: f"{SHORT}\n",
        3: "",
    }
    assert [actual[doc_id].n_lines for doc_id in texts] == [4, 3, 1, 2, 2, 1]
    assert [actual[doc_id].n_dropped for doc_id in texts] == [2, 0, 1, 0, 0, 0]
    assert not tight_spark.catalog.listTables(pattern="line_run_*")


def test_live_runs_cover_all_batches_with_bounded_run_count():
    assert live_runs(17, 3) == [range(16, 17), range(15, 16), range(9, 15), range(0, 9)]
    for n_batches in range(300):
        runs = live_runs(n_batches, 4)
        assert [batch_id for run in reversed(runs) for batch_id in run] == list(
            range(n_batches)
        )
        assert len(runs) <= 3 + 4


def test_index_resumes_compacts_and_adds_batches_idempotently(spark, tmp_path):
    def make_batch_df(batch_id: int):
        lines = [
            (bytes([value]), -batch_id) for value in range(batch_id, 10 * batch_id + 10)
        ]
        return spark.createDataFrame(lines, "line_hash binary, doc_id long")

    for batch_id in (0, 1, 1, 2):
        with LineIndex(spark, str(tmp_path), fanout=2, buckets=2) as index:
            new_lines = sorted(index.add(batch_id, make_batch_df(batch_id)).collect())
        assert new_lines == [
            (bytes([10 * batch_id + value]), -batch_id) for value in range(10)
        ]

    buckets = [
        pq.read_table(path) for path in tmp_path.glob("run-000000-000002/*.parquet")
    ]
    assert len(buckets) == 2 and sum(map(len, buckets)) == 20
    assert all(bucket.equals(bucket.sort_by("line_hash")) for bucket in buckets)
    with LineIndex(spark, str(tmp_path)) as index, pytest.raises(
        ValueError, match="batch 4"
    ):
        index.add(5, make_batch_df(5))


def test_dedup_batch_removes_lines_indexed_by_earlier_batches(spark, tmp_path):
    first_batch = [(1, THRICE), (2, f"{THRICE}\n{SHORT}"), (None, THRICE)]
    third_batch = [(3, f"{TWICE}\n{THRICE}\n{SHORT}"), (4, None)]
    expected_first = {1: "", 2: f"{THRICE}\n{SHORT}", None: THRICE}
    expected_third = {3: f"{TWICE}\n{SHORT}", 4: None}
    runs = (
        (0, first_batch, expected_first),
        (1, [], {}),
        (2, third_batch, expected_third),
        (0, first_batch, expected_first),
    )
    for batch_id, rows, expected in runs:
        with LineIndex(spark, str(tmp_path), fanout=2, buckets=2) as index:
            deduped_df = dedup_batch(table(spark, rows), index, batch_id)
        assert dict(deduped_df.select("doc_id", "text").collect()) == expected
