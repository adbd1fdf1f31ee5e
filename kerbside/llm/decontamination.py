"""Detect documents that contain an exact or approximate match of a benchmark item.

Item-length windows slide over the words of each text. Windows and items get CGK embeddings, LSH
selects candidate pairs, and the exact edit distance verifies them; see `edit_search`. The benchmark
is broadcast in blocks of bounded size, and document text is never shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, sort_array, struct, xxhash64

from kerbside.llm.edit_search import MATCH, PassageIndex, MatchTolerance
from kerbside.llm.joins import broadcast_if_small
from kerbside.llm.workers import map_texts, sanitized_text
from kerbside.operators.rows import union_all

# The index of a block is about ten times as large as its text.
BLOCK_CHARACTERS = 8_000_000

_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name} bigint' for name in MATCH.names)}>>"
)


def _build_indexes(
    items: DataFrame, tolerance: MatchTolerance, block_characters: int
) -> Iterator[PassageIndex]:
    """Yield one index per block of items, always at least one.

    A block is closed once its text length reaches `block_characters`.
    """
    ids, texts, num_chars = [], [], 0
    for item_id, text in (
        items.select("item_id", sanitized_text()).distinct().toLocalIterator()
    ):
        if num_chars >= block_characters:
            yield PassageIndex(ids, pa.array(texts, pa.string()), tolerance)
            ids, texts, num_chars = [], [], 0
        ids.append(item_id)
        texts.append(text)
        num_chars += len(text)
    yield PassageIndex(ids, pa.array(texts, pa.string()), tolerance)


def _row_key() -> Column:
    """Build a non-null join key that distinguishes rows with duplicate or null ids by text hash."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def _find_matches(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance, block_characters: int
) -> DataFrame:
    def search_block(index: PassageIndex) -> DataFrame:
        matches = map_texts(docs.sparkSession, index.search, _MATCHES_SCHEMA)
        return docs.select(_row_key(), explode(matches).alias("match"))

    return union_all(
        map(search_block, _build_indexes(items, tolerance, block_characters))
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return doc_id, item_id, item_words, edits, start and end for each benchmark item match.

    `items` has the columns item_id and text. Matching ignores case and punctuation. `start` and
    `end` are zero-based character offsets. Among nearby matches, only the first with the fewest
    edits is reported. Items over 64 words are split evenly into passages, each matched separately.
    Null and empty texts never match, on either side. Items are deduplicated, documents are not,
    and null ids are preserved. The documents are scanned once per `block_characters` of item text.
    """
    return _find_matches(docs, items, tolerance, block_characters).select(
        "row_key.doc_id", "match.*"
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return doc_id, contaminated, n_matches and matches (see `find_leaks`) for every row."""
    matches = _find_matches(docs, items, tolerance, BLOCK_CHARACTERS).groupBy("row_key")
    matches = matches.agg(sort_array(collect_set("match")).alias("found"))
    return (
        docs.select(_row_key())
        .join(matches, "row_key", "left")
        .selectExpr(
            "row_key.doc_id",
            "found IS NOT NULL AS contaminated",
            "bigint(nvl(array_size(found), 0)) AS n_matches",
            "nvl(found, array()) AS matches",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` reports no match."""
    contaminated_keys = (
        _find_matches(docs, items, tolerance, BLOCK_CHARACTERS)
        .select("row_key")
        .distinct()
    )
    keyed_docs = docs.select(struct("*").alias("row"), _row_key())
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "row_key", "anti"
    ).select("row.*")
