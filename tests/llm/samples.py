"""Small test corpora and helpers. All texts, names and addresses are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from visitcast.sources.tables import create_local_df, get_table_path

# Synthetic blank, malformed and unusual texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "x",
    "two words",
    "12345 !!! ???",
    "ΟΔΟΣ Οδός İstanbul STRASSE straße ǅ",
    "é ́a a b c　d\x85e\x1cf\x00g",
    "日本語のテキスト、句読点。 한국어 😀👩‍👩‍👧 ½²",
    "It's  they'LL   don't 's  ' s \n\n end  ",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|",
    "a" * 5000,
]
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "node bucket spans document removed ids score label host verdict list kept copies _lane".split()


def generate_words(
    num_words: int, seed: int, syllables: str = "ba de ki lo mu na po ri su te va wo"
) -> list[str]:
    """Generate mostly distinct synthetic words from random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect the rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
