"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

1. Each document gets m small bands of minhashes, and every pair of bands forms a hash table key,
   so m (m - 1) / 2 tables cost only m bands. Identical shingle sets are deduplicated first.
2. A key can only collide if both of its halves do, so keys are built from shared half-keys only.
3. Buckets with the same minimum id (the pivot) are merged into a neighbourhood. It covers every
   candidate pair in those buckets without materializing the pairs.
4. Neighbourhoods are verified on full shingle sets, in bounded blocks that each include the pivot.
   A block emits only enough edges to connect it, so a duplicate cluster resolves in linear time.
5. If a multi-block neighbourhood still has several components, an exact bound based on each
   component's exclusive shingles prunes the documents that cannot match another component.
6. Remaining documents outside the largest component are compared with all others, two blocks per
   task, so no candidate is dropped even in heavily skewed buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, sort_array, struct

from kerbside.llm.components import connected_components
from kerbside.llm.joins import (
    broadcast_if_small,
    filter_multi_member_keys,
    with_aggregates,
)
from kerbside.llm.shingles import SKETCH_SCHEMA, SimilarityConfig
from kerbside.llm.workers import Batches, map_partitions, map_texts, sanitized_text
from kerbside.session import materialize


@dataclass(frozen=True)
class BlockSize:
    """Target number of documents and shingles per block. Affects performance, not results."""

    documents: int = 512
    shingles: int = 1_000_000

    def needed(self, condition: str = "true") -> str:
        """Return a SQL aggregate for the number of blocks needed by rows matching `condition`."""
        row_cost = f"greatest(n_shingles, {max(1, self.shingles // self.documents)})"
        return f"ceil(sum(IF({condition}, {row_cost}, 0)) / {self.shingles})"


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = map_texts(docs.sparkSession, similarity.sketches, SKETCH_SCHEMA).alias(
        "sketch"
    )
    return materialize(docs.select("doc_id", sketch).select("doc_id", "sketch.*"))


def _build_neighbourhoods(unique_sketches: DataFrame, blocks: BlockSize) -> DataFrame:
    """Return the members of each `pivot`'s neighbourhood, with its block count as `blocks`."""
    member_cols = ["doc_id", "digest", "n_shingles"]
    half_keys = unique_sketches.select(*member_cols, explode("halves").alias("half"))
    shared_half_keys = filter_multi_member_keys(half_keys, "half", "doc_id").groupBy(
        *member_cols
    )
    keys = (
        shared_half_keys.agg(sort_array(collect_list("half")).alias("halves"))
        .selectExpr("*", "posexplode(halves) AS (place, first_half)")
        .selectExpr("*", "explode(slice(halves, 1, place)) AS second_half")
        .selectExpr(*member_cols, "xxhash64(first_half, second_half) AS key")
    )
    members = filter_multi_member_keys(keys, "key", "doc_id").selectExpr(
        "lowest AS pivot", *member_cols
    )
    members = materialize(members.distinct())
    return materialize(
        with_aggregates(members, "pivot", "doc_id", f"{blocks.needed()} AS blocks")
    )


def _lookup_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the distinct (doc_id, text) pairs for the document ids in `rows`."""
    doc_ids = broadcast_if_small(rows.select("doc_id").distinct())
    return (
        docs.join(doc_ids, "doc_id", "semi")
        .select("doc_id", sanitized_text())
        .distinct()
    )


def _verify_tiles(batches: Batches, similarity: SimilarityConfig) -> Batches:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            sets = similarity.sets(batch["text"])
            sets = np.split(sets.values.to_numpy(), sets.offsets.to_numpy()[1:-1])
            yield from zip(
                *(batch[name].to_pylist() for name in ("tile", "block", "label")), sets
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_rows(), key=lambda row: row[0]):
            _, blocks, labels, sets = zip(*tile)
            # In a two-block tile, compare each document in the second block with the first block.
            is_single_block = blocks[0] == blocks[-1]
            compare_limits = (
                np.arange(len(sets))
                if is_single_block
                else np.searchsorted(blocks, blocks)
            )
            merged_labels = similarity.merge(
                sets, np.array(labels), compare_limits
            ).tolist()
            yield from {
                edge for edge in zip(labels, merged_labels) if edge[0] != edge[1]
            }

    for edge_batch in batched(iter_edges(), 10_000):
        yield pa.record_batch(list(np.array(edge_batch).T), ["label", "linked"])


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between the labels of similar documents assigned to the same tile."""
    assigned_texts = assignments.join(texts, "doc_id").select(
        "tile", "block", "label", "text"
    )
    tiles = assigned_texts.repartition("tile").sortWithinPartitions("tile", "block")
    verify_fn = partial(_verify_tiles, similarity=similarity)
    return map_partitions(tiles, verify_fn, "label bigint, linked bigint")


def _seats_within_blocks(members: DataFrame) -> DataFrame:
    blocked_df = members.withColumn("block", expr("pmod(hash(doc_id, pivot), blocks)"))
    tile_exprs = (
        "xxhash64(pivot, block) AS tile",
        "block",
        "explode(array(doc_id, pivot)) AS doc_id",
    )
    return (
        blocked_df.selectExpr(*tile_exprs).distinct().withColumn("label", col("doc_id"))
    )


def _with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's current connected component as `label`."""
    joined_df = members.join(components, col("doc_id") == col("node"), "left")
    label_expr = "nvl(component, doc_id) AS label"
    return materialize(
        joined_df.selectExpr("pivot", "doc_id", "n_shingles", label_expr)
    )


def _count_exclusive_shingles(
    labelled: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each text's shingles (`size`) and those exclusive to its component (`own`).

    Texts that share no shingles with another component are omitted.
    """
    shingles = map_texts(docs.sparkSession, similarity.sets, "array<bigint>").alias(
        "shingles"
    )
    # Materialize so that shingling is not pushed down to the scan and run on every document.
    sets = materialize(_lookup_texts(docs, labelled).select("doc_id", shingles))
    labels = broadcast_if_small(labelled.select("doc_id", "label").distinct())
    occurrences = sets.join(labels, "doc_id").selectExpr(
        "doc_id", "label", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    flagged_df = with_aggregates(
        occurrences, "shingle", "doc_id", "min(label) < max(label) AS shared"
    )
    exclusive_count = expr("greatest(size - count(*), 0) AS own")
    return flagged_df.filter("shared").groupBy("doc_id", "size").agg(exclusive_count)


def _prune_candidates(
    labelled: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could still match a different component in their neighbourhood.

    For texts in different components, exclusive shingles count towards the union but not the
    intersection, which gives an upper bound on Jaccard similarity. In linear time, this separates
    texts that only share boilerplate, and large clusters that resemble each other.
    """

    def build_bound_predicate(partner_exclusive_expr: str) -> str:
        return f"100 * (size - own) >= {similarity.percent}L * (size + {partner_exclusive_expr})"

    candidate_counts = _count_exclusive_shingles(labelled, docs, similarity).filter(
        build_bound_predicate("0")
    )
    candidates = materialize(labelled.join(candidate_counts, "doc_id"))
    candidates = with_aggregates(
        candidates, "pivot", "doc_id", "min(struct(own, label)) AS best"
    )
    runner_up_expr = "min(IF(label = best.label, NULL, own)) AS runner_up"
    candidates = with_aggregates(candidates, "pivot", "doc_id", runner_up_expr)
    pruned_df = candidates.filter(
        build_bound_predicate("IF(label = best.label, runner_up, best.own)")
    )
    return materialize(pruned_df.select(*labelled.columns).distinct())


def _seats_across_blocks(labelled: DataFrame, blocks: BlockSize) -> DataFrame:
    """Assign tiles that pair each member outside the largest component with every other member."""
    component_sizes = labelled.groupBy("pivot", "label").count()
    largest_components = component_sizes.groupBy("pivot").agg(
        expr("max(struct(count, label)).label AS main")
    )
    flagged_df = labelled.join(broadcast_if_small(largest_components), "pivot")
    flagged_df = flagged_df.selectExpr("*", "label <> main AS stray")
    count_exprs = (
        f"{blocks.needed('stray')} AS of_strays",
        f"{blocks.needed('NOT stray')} AS of_main",
    )
    counted_df = with_aggregates(flagged_df, "pivot", "doc_id", *count_exprs).filter(
        "of_strays > 0"
    )
    block_expr = "IF(stray, pmod(hash(doc_id), of_strays), of_strays + pmod(hash(doc_id), of_main))"
    partner_expr = (
        "explode(sequence(0, of_strays + IF(stray, of_main, 0) - 1)) AS partner"
    )
    return counted_df.selectExpr(
        "*", f"{block_expr} AS block", partner_expr
    ).selectExpr(
        "xxhash64(pivot, least(block, partner), greatest(block, partner)) AS tile",
        "block",
        "doc_id",
        "label",
    )


def _find_components(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    blocks: BlockSize,
) -> DataFrame:
    """Return `node` and `component` for every document connected to one with a lower id."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    set_digests = valid_sketches.select(
        "doc_id", struct("digest", "check_digest").alias("set")
    )
    exact_edges = filter_multi_member_keys(set_digests, "set", "doc_id").select(
        "doc_id", "lowest"
    )
    by_sketch = valid_sketches.groupBy(*valid_sketches.drop("doc_id").columns)
    members = _build_neighbourhoods(
        by_sketch.agg(F.min("doc_id").alias("doc_id")), blocks
    )

    edges = _verify_candidates(
        _seats_within_blocks(members), _lookup_texts(docs, members), similarity
    )
    components = connected_components(edges.union(exact_edges))

    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    candidates = _prune_candidates(
        _with_component_labels(multi_block_members, components), docs, similarity
    )
    if candidates.isEmpty():
        return components
    assignments = materialize(_seats_across_blocks(candidates, blocks))
    edges = _verify_candidates(
        assignments, _lookup_texts(docs, assignments), similarity
    )
    return connected_components(edges.union(components))


def flag_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocks: BlockSize = BlockSize(),
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the lowest connected id) and kept for every row.

    Texts are split on ASCII whitespace and A-Z is lowercased. Texts without words, including null
    and empty ones, have no shingles and never match. Rows with a null id never match either: they
    are kept, with a null component_id. Rows sharing an id are treated as one document with all of
    their matches.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = _compute_sketches(docs, similarity)
    components = _find_components(docs, sketches, similarity, blocks)
    return sketches.join(components, col("doc_id") == col("node"), "left").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component, doc_id) AS component_id",
        "node IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocks: BlockSize = BlockSize(),
) -> DataFrame:
    """Deduplicate `docs`, keeping the lowest id in each cluster (see `flag_near_duplicates`)."""
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    components = _find_components(
        texts, _compute_sketches(texts, similarity), similarity, blocks
    )
    duplicate_ids = broadcast_if_small(components.select("node"))
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["node"], "anti")
