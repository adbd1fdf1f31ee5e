"""URL allowlist and blocklist filtering by hash prefix.

Each URL is expanded into lookup expressions that pair a host suffix with a path prefix. These are
equi-joined to the rules on the first four bytes of their SHA-256 and verified against the full
digest. The longest matching rule takes precedence. Only built-in DataFrame operations are used.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from kerbside.llm.joins import broadcast_if_small
from kerbside.operators.rows import with_computed
from kerbside.session import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Hash table overhead per rule, excluding its text.
_RULE_BYTES = 128
_SALT_BUCKETS = 16
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _null_to_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def _address_columns() -> list[Column]:
    """Return a page_id hash, host and path. The hash is never null and reduces hot-URL skew."""
    host, path = (
        regexp_extract(_null_to_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    page_hash = xxhash64("page_id").alias("page")
    return [page_hash, _ascii_lower(host).alias("host"), path.alias("path")]


def _with_hashes(rows: DataFrame, host: str, path: str, prefix_bytes: int) -> DataFrame:
    """Add the `digest` of host#path and its `prefix`. The # is unambiguous: no host contains it."""
    digest = unhex(sha2(concat(host, lit("#"), path), 256))
    prefix = substring("digest", 1, prefix_bytes)
    return with_computed(rows, "digest", digest).withColumn("prefix", prefix)


def _validate_and_deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one validated rule per host and path. On conflict, block overrides allow."""
    is_valid = col("verdict").isin(ALLOW, BLOCK)
    verdict_error = raise_error(
        concat(lit("a verdict is allow or block, not "), "verdict")
    )
    normalized = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        _ascii_lower(col("host")).alias("host"),
        _null_to_empty("path").alias("path"),
        when(is_valid, col("verdict") == BLOCK)
        .otherwise(verdict_error)
        .alias("blocks"),
    )
    return materialize(
        normalized.groupBy("host", "path").agg(F.max("blocks").alias("blocks"))
    )


def _find_winning_rules(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence `rule` and its `blocks` flag for each URL with a match."""
    rules = _validate_and_deduplicate_rules(rules)
    label_counts, path_lengths, estimated_bytes = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
        F.sum(octet_length(concat("host", "path")) + _RULE_BYTES),
    ).first()

    def filter_lengths(max_length: Column, lengths: list[int]) -> Column:
        return F.filter(
            lit(lengths).cast("array<int>"), lambda length: length <= max_length
        )

    # Only generate expressions for host label counts and path lengths that occur in the rules.
    suffix_labels = explode(filter_lengths(size(split("host", r"\.")), label_counts))
    prefix_length = explode(filter_lengths(F.length("path"), path_lengths))
    expressions = urls.withColumn("labels", suffix_labels).withColumn(
        "characters", prefix_length
    )
    expressions = expressions.selectExpr(
        *urls.columns,
        "substring_index(host, '.', -labels) AS host_suffix",
        "left(path, characters) AS path_prefix",
    )
    url_keys = _with_hashes(expressions, "host_suffix", "path_prefix", prefix_bytes)
    rule_keys = _with_hashes(rules, "host", "path", prefix_bytes).selectExpr(
        "prefix",
        "array(digest) AS digests",
        "struct(length(host || path) AS length, blocks, host || path AS rule) AS precedence",
    )
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        candidates = url_keys.join(broadcast(rule_keys), "prefix")
    else:
        url_keys = url_keys.withColumn(
            "salt", pmod(F.hash(*urls.columns), lit(_SALT_BUCKETS))
        )
        rule_keys = rule_keys.withColumn(
            "salt", explode(lit(list(range(_SALT_BUCKETS))))
        )
        candidates = url_keys.join(rule_keys.hint("merge"), ["prefix", "salt"])
    # Use array_contains to keep the join key short: Spark would add a plain equality to the key.
    matches = candidates.filter(array_contains("digests", col("digest")))
    best_matches = matches.groupBy(*urls.columns).agg(F.max("precedence").alias("best"))
    return best_matches.select(*urls.columns, "best.rule", "best.blocks")


def _blocks_by_default(default: str) -> bool:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is allow or block, not {default}")
    return default == BLOCK


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return page_id, host, path, rule and verdict for every row of `pages` (page_id, url).

    The host runs from the first :// to the next /, ? or #, with A-Z lowercased, and the path
    from there to ? or #. Both are empty if the URL is null or has no ://.

    `rules` has host, path and verdict columns. A rule matches its host and all subdomains when its
    path is a prefix of the URL path. The longest rule wins; ties go to a blocking rule, then to
    the lexicographically last. With no match, `rule` is null and the verdict is `default`. Rules
    without a host or verdict are ignored, and rules without a path match all paths. Duplicate
    pages and pages with a null id are classified like any other.
    """
    is_blocked = coalesce("blocks", lit(_blocks_by_default(default)))
    urls = pages.select("page_id", *_address_columns())
    matches = _find_winning_rules(urls.drop("page_id"), rules, prefix_bytes)
    return urls.join(matches, ["page", "host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows of `pages` that `classify_urls` allows.

    Only exceptions to the default are joined back. If they fit in a broadcast, no page is shuffled.
    """
    default_block = _blocks_by_default(default)
    join_key = unhex(sha2(concat_ws("#", "page", "host", "path"), 256)).alias("key")
    matches = _find_winning_rules(
        pages.select(*_address_columns()), rules, PREFIX_BYTES
    )
    overrides = broadcast_if_small(
        matches.filter(col("blocks") != default_block).select(join_key)
    )
    keyed_df = pages.select(struct("*").alias("row"), *_address_columns()).select(
        "row", join_key
    )
    return keyed_df.join(overrides, "key", "semi" if default_block else "anti").select(
        "row.*"
    )
