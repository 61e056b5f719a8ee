import numpy as np
import pyarrow.parquet as pq
import pytest

from ridegauge.llm.jobs import shard_places
from ridegauge.llm.sharding import FeistelShuffle, assign_shards, write_shards
from tests.llm.corpus import table


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 16, 17, 1000, 4097])
def test_shuffle_is_an_invertible_permutation(rows):
    shuffle = FeistelShuffle(rows, shards=7, seed=3)
    shards, slots = shuffle.place_of(np.arange(rows))
    assert sorted(slots * 7 + shards) == list(range(rows))
    assert shuffle.row_at(shards, slots).tolist() == list(range(rows))


def test_shuffle_randomizes_order_by_seed_without_lookup_table():
    indices = np.arange(10_000)
    first, second = (
        FeistelShuffle(10_000, 1, seed).place_of(indices)[1] for seed in (1, 2)
    )
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.04
    large_shuffle = FeistelShuffle(10**15, 4096, 1)
    assert large_shuffle.row_at(
        *large_shuffle.place_of([0, 10**15 - 1])
    ).tolist() == [0, 10**15 - 1]
    with pytest.raises(ValueError, match="only"):
        large_shuffle.place_of([10**15])


def test_shard_assignment_is_independent_of_partitioning_with_skewed_ids(spark):
    ids = [None] * 100 + [i**3 for i in range(-50, 50)] + [8] * 100
    df = table(spark, [(doc_id, f"text {i}") for i, doc_id in enumerate(ids)])
    actual, repartitioned = (
        assign_shards(source_df, 7).orderBy("row_number").collect()
        for source_df in (df, df.repartition(5, "text"))
    )
    assert actual == repartitioned
    assert [row.row_number for row in actual] == list(range(300))
    assert [row.doc_id for row in actual] == [None] * 100 + sorted(ids[100:])
    expected = zip(*FeistelShuffle(300, 7, 42).place_of(np.arange(300)))
    assert [(row.shard, row.slot) for row in actual] == list(expected)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = table(session, [(doc_id, f"text {doc_id}") for doc_id in range(90)])
    write_shards(assign_shards(df, 3, seed=5), f"{tmp_path}/shards")
    for shard in range(3):
        paths = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        texts = [
            text for path in paths for text in pq.read_table(path)["text"].to_pylist()
        ]
        expected_ids = FeistelShuffle(90, 3, 5).row_at(shard, np.arange(30))
        assert len(paths) > 1 and texts == [f"text {doc_id}" for doc_id in expected_ids]


def reference_position(index: int, n_rows: int, seed: int) -> int:
    """Permute a single index using a pure-Python Feistel network with cycle walking."""

    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    modulus = next(2**bits for bits in range(1, 33) if 4**bits >= n_rows)
    while True:
        left, right = divmod(index, modulus)
        for round_index in range(8):
            left, right = (
                right,
                left
                ^ splitmix64(right ^ splitmix64(splitmix64(seed) + round_index))
                % modulus,
            )
        if (index := right * modulus + left) < n_rows:
            return index


def test_sharding_job_matches_python_reference(spark, data_dir):
    ids = sorted(pq.read_table(f"{data_dir}/documents.parquet")["doc_id"].to_pylist())
    actual = {
        row.doc_id: (row.slot, row.shard)
        for row in shard_places(spark, data_dir).collect()
    }
    assert actual == {
        doc_id: divmod(reference_position(rank, len(ids), 42), 24)
        for rank, doc_id in enumerate(ids)
    }


def test_shard_assignment_of_duplicate_ids_is_independent_of_shuffle_partitions(spark):
    def collect_assignments(n_partitions: int) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        df = table(session, [(i // 3, f"text {i}") for i in range(600)])
        return sorted(assign_shards(df, 7).collect())

    assert collect_assignments(4) == collect_assignments(16)
