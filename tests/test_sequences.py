"""Test that sliced operators match a per-key Python reference, regardless of slice width."""

from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, expr, floor

from kerbside.operators import sequences
from tests.builders import at, make_df
from tests.compare import collect_values

_random = Random(11)
SERIES = {
    key: [
        (step, _random.randrange(-5, 6))
        for step in sorted(_random.sample(range(-90, 90), size))
    ]
    for key, size in {"hot": 120, "sparse": 12, "single": 1}.items()
}


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        {"key": key, "step": step, "n": n} for key in SERIES for step, n in SERIES[key]
    ]
    return make_df(
        spark, "key string, step int, n int", Random(1).sample(records, len(records))
    )


@pytest.fixture(params=[1, 7, 1000])
def slice_of(spark, request):
    return floor(col("step") / request.param)


def test_pair_consecutive_rows(rows, slice_of):
    result = sequences.pair_consecutive_rows(rows, ["key"], ["step"], slice_of)
    expected = [
        (key, prev[0], curr[1])
        for key in SERIES
        for prev, curr in pairwise(SERIES[key])
    ]
    assert collect_values(result, "key", "previous.step", "current.n") == sorted(
        expected
    )


def test_sum_consecutive_pairs(rows, slice_of):
    measures = {"moved": expr("abs(current.n - previous.n)")}
    slice_sums = sequences.sum_consecutive_pairs(
        rows, ["key"], ["step"], slice_of, measures
    )
    expected = {
        key: sum(abs(curr[1] - prev[1]) for prev, curr in pairwise(SERIES[key]))
        for key in SERIES
    }
    assert dict(slice_sums.groupBy("key").sum("moved").collect()) == expected


def test_with_run_start(rows, slice_of):
    intervals = rows.selectExpr("*", "step + abs(n) AS reach", "step AS start")
    result = sequences.with_run_start(
        intervals, ["key"], "step", slice_of, "reach", "start"
    )
    expected = []
    for key, series in SERIES.items():
        prev_end = run_start = -1000
        for step, n in series:
            run_start = step if step > prev_end else run_start
            prev_end = step + abs(n)
            expected.append((key, step, run_start))
    assert collect_values(result, "key", "step", "run_start") == sorted(expected)


def test_running_totals_and_maxima(rows, slice_of):
    totals = sequences.with_total_before(rows, ["key"], ["step"], slice_of, "n")
    result = sequences.with_max_before(
        totals, ["key"], ["step"], slice_of, "total_before"
    )
    expected = []
    for key, series in SERIES.items():
        prefix_sums = [sum(n for _, n in series[:i]) for i in range(len(series))]
        for i, (step, _) in enumerate(series):
            expected.append(
                (key, step, prefix_sums[i], max(prefix_sums[:i], default=None))
            )
    assert collect_values(
        result, "key", "step", "total_before", "max_before"
    ) == sorted(expected)


def test_tied_values_have_same_rank(spark):
    values = [
        0.0,
        -0.0,
        1e-12,
        5.0,
        5.0,
        5.000001,
        -7.5,
        1e308,
        float("-inf"),
        float("inf"),
    ]
    ranked = sequences.with_rank(
        make_df(spark, "x double", [{"x": x} for x in values]), "x", "rank"
    )
    expected = [(x, 1 + sum(other < x for other in values)) for x in values]
    assert collect_values(ranked, "x", "rank") == sorted(expected)


def test_even_slices_preserve_order_and_split_identical_timestamps(spark):
    rng = Random(2)
    seconds = (
        [0] * 3000 + [rng.randrange(-5000, 5000) for _ in range(3000)] + [10**11] * 5
    )
    records = [
        {
            "at": at("08:00") + timedelta(seconds=second),
            "id": rng.randrange(-(2**63), 2**63),
        }
        for second in seconds
    ]
    df = make_df(spark, "at timestamp, id bigint", records)
    sliced = sequences.with_even_slices(
        df, "at", "id", sequences.sample_for_slicing(df)
    )
    slice_ids = [
        slice_id for *_, slice_id in collect_values(sliced, "at", "id", "slice")
    ]
    assert [slice_id for slice_id, _ in groupby(slice_ids)] == sorted(set(slice_ids))
    assert max(Counter(slice_ids).values()) < len(records) / 30


@pytest.mark.parametrize("size", [30_000, 900_000])
def test_only_hot_key_is_sliced_regardless_of_table_size(spark, size):
    is_hot_key = "id % 3 = 0"
    df = spark.range(size).selectExpr(
        "id",
        f"if({is_hot_key}, -1, id % 1000) AS key",
        f"timestamp_seconds(if({is_hot_key}, 1e9, 1e9 + id)) AS at",
    )
    sliced = sequences.with_even_slices(
        df, "at", "id", sequences.sample_for_slicing(df), "key"
    )
    slice_sizes = sliced.groupBy("key", "slice").count().collect()
    hot_slice_sizes = [row["count"] for row in slice_sizes if row["key"] == -1]
    assert len(slice_sizes) - len(hot_slice_sizes) == 1000
    assert max(hot_slice_sizes) < size / 100
