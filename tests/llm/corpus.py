"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka ki ku ta to mi mo na no ra ri sa".split(),
    "bb": "sch ein ung ber ach ü ß keit lich zu pf".split(),
    "cc": "eau oi é ment que ou è ç elle eux vi".split(),
}

LONG_TEXT = " ".join(f"word{i % 9973}" for i in range(150_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "12345 !!!",
    "two words",
    "It's  spaced ,oddly.\n\nYes;no:MAYBE!? \n",
    "nul\x00inside and\u00a0no-break\u2003em \u0085next \u3000wide",
    "café cafe\u0301 İstanbul ΟΔΟΣ straße",
    "日本語のテキスト、句読点。😀👩‍👩‍👧",
    "x\n\n<|endoftext|> y  <|endoftext|><|startoftext|>z, <|ENDOFTEXT|>",
    "a" * 5000,
]

# Output and temporary column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    score kept digest row row_key salt lowest node component label pivot tile block place keep_id
    group_size token_ids n_tokens decoded lang_pred languages match found words shard start host
    path rule verdict page sketch confirmed line_scores dotted.name
""".split()


def generate_words(count: int, seed: object, language: str = "aa") -> list[str]:
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object, language: str = "aa") -> str:
    """Generate `count` words of text, with one sentence of up to twelve words per line."""
    words = generate_words(count, seed, language)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str = "doc_id text"
) -> DataFrame:
    """Build a DataFrame from (id, text) rows."""
    rows = list(rows)
    ids, texts = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(["int64", "string"])
    )
    return spark.createDataFrame(pa.table([ids, texts], columns.split()))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, a very long text, a duplicate row, and shared or null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]))
    duplicate_rows = [(100, prose(40, "repeated"))] * 2
    shared_id_rows = [(101, prose(30, "one")), (101, prose(30, "other"))]
    return (
        rows
        + duplicate_rows
        + shared_id_rows
        + [(None, prose(20, "nameless")), (None, None)]
    )


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' columns. Half of them are null."""
    values = [lit("mine"), lit(None).cast("string")]
    return docs.select(
        "*", *(values[i % 2].alias(name) for i, name in enumerate(CONFLICTING_COLUMNS))
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
