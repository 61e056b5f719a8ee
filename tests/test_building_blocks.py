"""Tests for skew-resistant operators, checked against brute-force reference implementations."""

import itertools
import math
import random
import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegauge.operators import ordered, periods, sampling, statistics
from ridegauge.operators.cancellations import with_cancelling_party
from ridegauge.operators.joins import join_lookup
from ridegauge.operators.versions import latest_per_key
from tests.builders import START, at, make_df, table, values


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_only_when_small(spark, cramped_spark, monkeypatch):
    monkeypatch.setattr("ridegauge.operators.joins.SALTED_KEYS", 2)

    def build_join(session):
        facts_df = session.range(0, 60, numPartitions=6).withColumn(
            "key", F.nullif(F.col("id") % 3, F.lit(2))
        )
        return join_lookup(
            facts_df,
            make_df(session, "key long, word string", [(0, "a"), (None, "b")]),
            ["key"],
        )

    assert re.findall(r"\w+Join", get_executed_plan(build_join(spark))) == [
        "BroadcastHashJoin"
    ]
    assert re.search(
        r"SortMergeJoin .*_salt", get_executed_plan(build_join(cramped_spark))
    )
    expected = [(n, *[(0, "a"), (1, None), (None, "b")][n % 3]) for n in range(60)]
    assert values(build_join(spark)) == values(build_join(cramped_spark)) == expected


def test_latest_per_key_keeps_entire_latest_row(spark):
    versions = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        (None, 5, "x"),
        (None, 4, "y"),
    ]
    df = make_df(spark, "key string, version int, word string", versions)
    assert values(latest_per_key(df, ["key"], "version")) == [
        (None, 5, "x"),
        ("a", 2, None),
    ]


@pytest.fixture
def scattered():
    rng = random.Random(1)
    return {
        key: sorted(rng.sample(range(-300, 300), size))
        for key, size in [(None, 9), ("hot", 90), ("x", 1)]
    }


def test_running_sums_continue_across_buckets(spark, scattered):
    df = make_df(
        spark,
        "key string, n long",
        [(key, n) for key in scattered for n in scattered[key]],
    )
    result_df = ordered.with_running_sums(
        df, ["key"], ["n"], F.floor(F.col("n") / 20), ["n"]
    )
    assert values(result_df, "key", "n", "running_n", "total_n") == [
        (key, n, running_sum, sum(numbers))
        for key, numbers in scattered.items()
        for n, running_sum in zip(numbers, itertools.accumulate(numbers))
    ]


def test_only_hot_keys_are_split_into_buckets(cramped_spark, scattered):
    def with_next_and_split_flag(subset_df, bucket):
        with_next_df = ordered.with_next(
            subset_df.distinct(), ["key"], ["n"], bucket, "next"
        )
        return with_next_df.withColumn("split", F.lit(bucket is not None))

    df = make_df(
        cramped_spark,
        "key string, n long",
        [(key, n) for key in scattered for n in scattered[key]] * 2,
    )
    assert values(
        ordered.split_hot_keys(
            df, "key", F.floor(F.col("n") / 20), with_next_and_split_flag
        )
    ) == [
        (key, n, next_n, key == "hot")
        for key, numbers in scattered.items()
        for n, next_n in itertools.zip_longest(numbers, numbers[1:])
    ]


@pytest.mark.parametrize("lazy", [False, True])
def test_exact_quantiles_match_numpy(spark, lazy):
    rng = np.random.default_rng(2)
    groups = {
        None: [5.0],
        "apart": [-1e12, 3.0],
        "close": list(1e9 + rng.random(50)),
        "hot": [7.5] * 400 + list(rng.normal(7, 50, 301)),
        "ties": list(rng.integers(-2, 3, 40).astype(float)),
    }
    probabilities = {"min": 0, "low": 0.25, "median": 0.5, "high": 0.99, "max": 1}
    invalid_values = [None, math.nan, math.inf]
    rows = [
        (key, value)
        for key in [*groups, "junk"]
        for value in groups.get(key, []) + invalid_values
    ]
    result_df = statistics.exact_quantiles(
        make_df(spark, "key string, x double", rows), "x", probabilities, ["key"], lazy
    )
    assert {key: quantiles for key, *quantiles in values(result_df)} == {
        key: pytest.approx(
            np.quantile(numbers, list(probabilities.values())), rel=1e-13
        )
        for key, numbers in groups.items()
    }


@pytest.mark.parametrize(
    ("numbers", "kept"),
    [
        ([1, 2, 4, 10, 100, None], [1, 2, 4, 10]),
        ([-22, 2, 4, 10, 34], [-22, 2, 4, 10, 34]),
        ([math.nan], []),
    ],
)
def test_iqr_bounds_are_inclusive(spark, numbers, kept):
    assert (
        values(
            statistics.remove_iqr_outliers(
                make_df(spark, "x double", list(zip(numbers))), "x"
            )
        )
        == kept
    )


def test_zscores_for_varying_constant_and_single_value_groups(spark):
    groups = {
        None: [1, 2, 3, None],
        "constant": [0.1, 0.1, 0.1, None],
        "lone": [7, None],
    }
    df = make_df(
        spark, "key string, x double", [(key, x) for key in groups for x in groups[key]]
    )
    scores = [score for *_, score in values(statistics.with_zscore(df, "x", ["key"]))]
    assert scores == [None, -1, 0, 1] + [0] * 4 + [None] * 2


def test_counts_in_overlapping_periods(spark):
    rng = random.Random(3)

    def random_timestamp():
        return START + timedelta(
            days=rng.choice([0, 45]), minutes=rng.randrange(0, 200, 10)
        )

    events = [
        (rng.choice(["a", "a", "b", None]), random_timestamp()) for _ in range(300)
    ]
    intervals = [
        (n, rng.choice(["a", "a", "c", None]), random_timestamp(), random_timestamp())
        for n in range(80)
    ]
    intervals.append((80, "b", at("1900-01-01"), at("9999-12-31")))
    result_df = periods.count_in_periods(
        make_df(spark, "key string, t timestamp", events),
        "t",
        make_df(
            spark,
            "id int, key string, start_time timestamp, end_time timestamp",
            intervals,
        ),
        "key",
        {"inside": F.lit(True)},
    )
    assert values(result_df, "id", "inside") == [
        (n, sum(key is not None and key == k and start <= t < end for k, t in events))
        for n, key, start, end in intervals
    ]


def test_overlap_flag_does_not_duplicate_rows(spark):
    intervals = [
        ("01:30", "03:00"),
        ("01:45", "02:15"),
        ("02:00", "03:00:00.000001"),
        ("05:30", "05:30"),
        ("06:45", "06:15"),
        ("08:59", "9999-12-31"),
    ]
    events_df = table(
        spark,
        "local_events",
        *({"start_time": at(start), "end_time": at(end)} for start, end in intervals),
    )
    trips_df = table(
        spark, "trips", *({"request_time": at(f"0{hour}:10")} for hour in range(10))
    )
    flagged_df = periods.with_overlap_flag(
        trips_df, "request_time", events_df, "zone_id", "on"
    )
    assert [flag for _, flag in values(flagged_df, "request_time", "on")] == [
        0,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("count", [1, 20, 21, 500])
def test_take_ordered_matches_full_sort(spark, count):
    numbers = [n // 2 for n in range(-50, 150)]
    df = make_df(spark, "n long", list(zip(reversed(numbers))))
    assert (
        values(sampling.take_ordered(df, ["n"], F.floor(F.col("n") / 5), count))
        == numbers[:count]
    )


def test_sample_depends_only_on_keys_and_seed(spark):
    df = spark.range(3_000).withColumn("twice", F.col("id") * 2)
    sample = values(sampling.deterministic_sample(df, "id", 300))
    assert len(set(sample)) == 300
    assert (
        values(sampling.deterministic_sample(df.union(df).repartition(5), "id", 300))
        == sample
    )
    assert values(sampling.deterministic_sample(df, "id", 300, seed=1)) != sample
    assert sampling.deterministic_sample(df, "id", 5_000).count() == 3_000


def test_sample_reaches_requested_size_when_first_pass_undersamples(spark):
    df = spark.range(500).withColumn("twice", F.col("id") * 2)
    assert {
        sampling.deterministic_sample(df, "id", 1, seed).count() for seed in range(12)
    } == {1}


def test_aqe_splits_skewed_trip_id_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    trip_id = F.least("id", F.lit(2)).cast("string").alias("trip_id")
    trips_df = session.range(200_000, numPartitions=4).select(trip_id)
    cancellations_df = table(session, "cancellations", {"cancelled_by": "driver"}, {})
    counts_df = (
        with_cancelling_party(trips_df, cancellations_df).groupBy("by_rider").count()
    )
    assert values(counts_df) == [(None, 1), (False, 1), (True, 199_998)]
    assert "skew=true" in get_executed_plan(counts_df)
