"""Tests for exact and near deduplication against brute-force reference implementations."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from kerbside.llm import exact_dedup, joins, near_dedup
from kerbside.llm.components import connected_components
from kerbside.llm.near_dedup import BlockSize
from kerbside.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    LONG_TEXT,
    to_multiset,
    documents,
    make_edge_case_rows,
    table,
    add_conflicting_columns,
    generate_words,
)


def find_connected_components(edges: list[tuple]) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def deduplicate_brute_force(rows: list[tuple], similarity: SimilarityConfig) -> Counter:
    shingle_sets = [
        (doc_id, get_shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    pairs = itertools.combinations(
        [(n, shingles) for n, shingles in shingle_sets if shingles and n is not None], 2
    )
    component_ids = find_connected_components(
        [
            (m, n)
            for (m, a), (n, b) in pairs
            if 100 * len(a & b) >= similarity.percent * len(a | b)
        ]
    )
    return to_multiset(
        (n, len(shingles), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingles in shingle_sets
    )


def generate_near_duplicates(
    count: int, num_words: int, max_edits: int, seed: int
) -> list[str]:
    rng = random.Random(seed)
    original = generate_words(num_words, seed)
    edits = (
        rng.sample(range(num_words), rng.randint(0, max_edits)) for _ in range(count)
    )
    return [
        " ".join(
            f"new{rng.randrange(3)}" if n in positions else w
            for n, w in enumerate(original)
        )
        for positions in edits
    ]


@pytest.mark.parametrize("counters", [1, 4, exact_dedup.HEAVY_HITTER_COUNTERS])
def test_exact_dedup_is_independent_of_heavy_hitter_counters(spark, counters):
    rows = make_edge_case_rows() + [
        (200 + n, "hot" if n % 3 else f"text {n % 20}") for n in range(200)
    ]
    rows += [(399, "hot"), (None, "hot"), (500, "Hot"), (501, "hot "), (502, LONG_TEXT)]
    docs = add_conflicting_columns(table(spark, rows)).repartition(5)
    group_sizes = Counter(text or "" for _, text in rows)
    max_id_by_text = {
        text or "": n
        for n, text in sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    }
    texts = [(n, text or "") for n, text in rows]
    assert to_multiset(
        exact_dedup.flag_exact_duplicates(docs, counters)
    ) == to_multiset(
        (
            n,
            max_id_by_text[text],
            group_sizes[text],
            n == max_id_by_text[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for n, text in texts
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    assert to_multiset(
        (row.text or "", row.doc_id) for row in deduped_df.collect()
    ) == to_multiset(max_id_by_text.items())


def test_exact_dedup_breaks_ties_deterministically(spark):
    for sources in (["a", "b"], ["b", "a"]):
        docs = spark.createDataFrame(
            [(1, "x", s) for s in sources], ["doc_id", "text", "source"]
        )
        assert to_multiset(exact_dedup.drop_exact_duplicates(docs)) == to_multiset(
            [(1, "x", "a")]
        )


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(2)
    stream = [b"%d" % int(rng.paretovariate(0.6)) for _ in range(20_000)]
    batches = (
        pa.record_batch({"digest": chunk}) for chunk in itertools.batched(stream, 300)
    )
    summary = pa.Table.from_batches(
        exact_dedup.misra_gries(batches, counters=19)
    ).to_pydict()
    weights = dict(zip(summary["digest"], summary["weight"]))
    assert len(weights) <= 19
    assert all(
        0 <= n - weights.get(digest, 0) <= 1000 for digest, n in Counter(stream).items()
    )


def test_find_heavy_hitters_returns_exactly_the_frequent_digests(spark):
    digest_expr = (
        "CASE WHEN id % 3 = 0 THEN 'a' WHEN id < 500 THEN 'b' ELSE string(id % 700) END"
    )
    digests_df = spark.range(0, 3000, 1, 7).selectExpr(
        "id AS doc_id", f"binary({digest_expr}) AS digest"
    )
    expected = [(b"a", 2997, 1000), (b"b", 499, 333)]
    assert to_multiset(
        exact_dedup.find_heavy_hitters(digests_df, counters=9)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "similarity, blocks",
    [
        (SimilarityConfig(3, 85), BlockSize()),
        (SimilarityConfig(3, 85), BlockSize(7)),
        (SimilarityConfig(), BlockSize(20, 900)),
    ],
)
def test_near_dedup_matches_brute_force_for_any_block_size(spark, similarity, blocks):
    boilerplate = " ".join(generate_words(60, "boilerplate"))
    chain = generate_words(400, "chain")
    texts = generate_near_duplicates(150, 100, 6, seed=1) + generate_near_duplicates(
        5, 300, 8, seed=2
    )
    texts += [
        " ".join([boilerplate, *generate_words(count, count)])
        for count in range(0, 60, 2)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 7)]
    random.Random(3).shuffle(texts)
    expected = deduplicate_brute_force(list(enumerate(texts)), similarity)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 180
    assert (
        to_multiset(
            near_dedup.flag_near_duplicates(documents(spark, texts), similarity, blocks)
        )
        == expected
    )


def test_near_dedup_finds_cross_block_duplicates(spark, monkeypatch):
    shared_words = generate_words(120, "common")
    texts = [
        " ".join(shared_words + generate_words(20, n // 2) + [f"own{n}"])
        for n in range(60)
    ]

    def assign_singleton_tiles(members):
        return members.selectExpr(
            "doc_id AS tile", "0 AS block", "doc_id", "doc_id AS label"
        )

    monkeypatch.setattr(near_dedup, "_seats_within_blocks", assign_singleton_tiles)
    result = near_dedup.flag_near_duplicates(
        documents(spark, texts), blocks=BlockSize(shingles=200)
    )
    assert to_multiset(result.select("doc_id", "component_id")) == to_multiset(
        (n, n - n % 2) for n in range(60)
    )


def test_large_clusters_below_threshold_skip_cross_block_comparison(spark, monkeypatch):
    """The clusters share 86% of their shingles, which is a Jaccard similarity of 0.75."""
    shared_words = generate_words(180, "common")
    texts = [
        " ".join(shared_words + generate_words(28, n % 2) + [f"own{n}"])
        for n in range(300)
    ]
    monkeypatch.setattr(
        near_dedup, "_seats_across_blocks", lambda *_: pytest.fail("paired up")
    )
    result = near_dedup.flag_near_duplicates(
        documents(spark, texts), blocks=BlockSize(documents=10)
    )
    assert to_multiset(result.select("doc_id", "component_id")) == to_multiset(
        (n, n % 2) for n in range(300)
    )


def test_pruning_keeps_both_endpoints_of_cross_component_edges(spark):
    similarity = SimilarityConfig(shingle_words=1, percent=80)
    rng = random.Random(5)
    members, shingle_sets = [], []
    for pivot, label, _ in itertools.product(range(60), range(3), range(2)):
        members.append((pivot, len(shingle_sets), 0, 3 * pivot + label))
        component_shingles = {f"{pivot}-{label}-{n}" for n in range(rng.randint(0, 5))}
        shingle_sets.append(
            component_shingles | {f"{pivot}-{n}" for n in range(rng.randint(14, 16))}
        )
    endpoints = {
        src
        for src, dst in itertools.permutations(members, 2)
        if src[3] != dst[3]
        and 5 * len(shingle_sets[src[1]] & shingle_sets[dst[1]])
        >= 4 * len(shingle_sets[src[1]] | shingle_sets[dst[1]])
    }
    labelled_df = spark.createDataFrame(
        members, ["pivot", "doc_id", "n_shingles", "label"]
    )
    candidates_df = near_dedup._prune_candidates(
        labelled_df, documents(spark, map(" ".join, shingle_sets)), similarity
    )
    assert set() < endpoints <= set(to_multiset(candidates_df)) < set(members)


def test_near_dedup_handles_edge_cases(spark):
    threshold_words = [f"w{number}" for number in range(22)]
    rows = make_edge_case_rows() + [
        (200, LONG_TEXT + " more"),
        (201, " TWO\x0bwords\n"),
    ]
    rows += [(202, "É"), (203, "é")]
    rows += [(300 + offset, " ".join(threshold_words[offset:])) for offset in (0, 3, 7)]
    rows += [
        (400, make_edge_case_rows()[-2][1]),
        (401, make_edge_case_rows()[-3][1]),
        (402, make_edge_case_rows()[-4][1]),
    ]
    docs = add_conflicting_columns(table(spark, rows))
    similarity = SimilarityConfig(3, 85)
    expected = deduplicate_brute_force(rows, similarity)
    dropped_ids = {doc_id for doc_id, *_, is_kept in expected if not is_kept}
    assert dropped_ids == {200, 201, 303, 401, 402}
    assert to_multiset(near_dedup.flag_near_duplicates(docs, similarity)) == expected
    deduped_df = near_dedup.drop_near_duplicates(docs, similarity)
    assert to_multiset(deduped_df) == to_multiset(
        row for row in docs.collect() if row.doc_id not in dropped_ids
    )


def test_sketch_collisions_match_binomial_distribution():
    similarity = SimilarityConfig(shingle_words=1, percent=85)
    vocabularies = [[f"{pair}-{n}" for n in range(200)] for pair in range(2000)]
    left, right = (
        similarity.sketches(
            pa.array([" ".join(words[span]) for words in vocabularies])
        ).field("halves")
        for span in (slice(15, None), slice(None, -15))
    )
    collisions = (np.array(left.to_pylist()) == np.array(right.to_pylist())).sum(axis=1)
    trials = similarity.collections
    probability = 0.85**similarity.collection_size
    assert collisions.min() >= 2
    assert collisions.mean() == pytest.approx(trials * probability, rel=0.02)
    assert collisions.var() == pytest.approx(
        trials * probability * (1 - probability), rel=0.15
    )


def test_dedup_handles_empty_input(nothing):
    assert exact_dedup.flag_exact_duplicates(nothing).collect() == []
    assert exact_dedup.drop_exact_duplicates(nothing).collect() == []
    assert near_dedup.flag_near_duplicates(nothing).collect() == []


def test_connected_components_handles_chains_stars_self_loops_and_nulls(spark):
    chain = random.Random(4).sample(range(-300, 300), 600)
    edges = [
        *itertools.pairwise(chain),
        *((2000, n) for n in range(1000, 1300)),
        (1000, 2000),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (5000, 5000), (5001, None)], "a bigint, b bigint"
    )
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_skewed_key_is_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 16)
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    multi_member_df = joins.filter_multi_member_keys(skewed_df, "key", "id")
    partition_counts = (
        multi_member_df.groupBy(spark_partition_id(), "lowest").count().collect()
    )
    assert {row.lowest for row in partition_counts} == {0} and sum(
        row["count"] for row in partition_counts
    ) == 10_000
    assert max(row["count"] for row in partition_counts) < 2_000


def test_broadcast_if_small_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    for count, join_strategy in [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]:
        joined_df = spark.range(99).join(
            joins.broadcast_if_small(spark.range(count)), "id", "anti"
        )
        assert (
            join_strategy in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        assert joined_df.count() == 99 - count
