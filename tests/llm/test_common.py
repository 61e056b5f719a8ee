"""Tests for the utilities shared across operators."""

import os
import random
import re
from bisect import bisect_left

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridegauge.llm.common import frames, tasks
from ridegauge.llm.common.components import connected_components
from ridegauge.llm.common.scratch import Scratch
from ridegauge.llm.common.segments import SegmentEncoder
from ridegauge.llm.common.similarity import Banding


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 700)),
        (5000, 5000),
    ]
    with Scratch(spark) as scratch:
        result_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        )
        assert sorted(result_df.collect()) == [
            *((node, 0) for node in range(1, 100)),
            *((node, 200) for node in [*range(201, 700), 999]),
        ]


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": 2,
        "adaptive.forceOptimizeSkewedJoin": False,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    df = session.range(0, 60_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    counts_df = frames.with_group_aggregates(df, ["key"], n=F.count("*"))
    assert max(counts_df.toArrow()["n"].to_pylist()) == 20_000
    assert "skew=true" in counts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cuts", [[], [3], [1, 2, 5, 8], list(range(-1, 14, 2))])
def test_count_boundaries_below_matches_bisect_left(spark, cuts):
    actual = (
        spark.range(12)
        .select("id", frames.count_boundaries_below(F.col("id"), cuts))
        .collect()
    )
    assert dict(actual) == {value: bisect_left(cuts, value) for value in range(12)}


def test_scratch_cleanup_deletes_temp_tables_and_preserves_kept_results(spark):
    with Scratch(spark) as scratch:
        retained_df = scratch.keep(scratch.save(spark.range(5)))
        temp_dir = os.path.dirname(scratch.new_path())
        assert temp_dir.startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and os.path.isdir(temp_dir)
    assert not os.path.exists(temp_dir) and retained_df.count() == 5


def test_slices_are_bounded_and_preserve_all_rows():
    texts = ["x" * 700, None, "y" * 5000, *["z" * 100] * 20]
    batches = list(tasks.slices([pa.record_batch({"text": texts})], size=1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 3


def test_segment_encoder_returns_correct_ids_when_cache_is_full():
    cache_misses = []

    def encode(segments):
        cache_misses.extend(segments)
        return pa.array(
            [list(text.encode()) for text in segments], pa.list_(pa.int32())
        )

    encoder = SegmentEncoder(encode, capacity=3)
    for _ in range(2):
        ids = encoder.encode(pa.array(["a", "bc", "a", "d", "d"]), [0, 3, 3, 5])
        assert list(map(bytes, ids.to_pylist())) == [b"abca", b"", b"dd"]
    assert cache_misses == ["a", "bc", "d", "d"]


def test_banding_is_tuned_to_target_recall():
    assert Banding.tuned(85, 5, 192, 1e-6) == Banding(85, 5, bands=30, rows=6)
    assert Banding.tuned(80, 5, 96, 1e-3) == Banding(80, 5, bands=18, rows=5)
    with pytest.raises(ValueError, match="too few"):
        Banding.tuned(50, 5, 4, 1e-6)


def test_rows_are_partially_deduplicated_before_shuffle(tight_spark):
    docs_df = tight_spark.range(0, 9_000, 1, 4).selectExpr(
        "id % 3 AS doc_id", "'same' AS text"
    )
    results_df = tight_spark.range(1).selectExpr(
        "id doc_id", "xxhash64('same') text_hash", "7 n"
    )
    joined_df = frames.join_document_results(
        docs_df, results_df, lambda result: {"n": result["n"]}, distinct=True
    )
    assert sorted(joined_df.collect()) == [
        (0, "same", 7),
        (1, "same", None),
        (2, "same", None),
    ]
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
