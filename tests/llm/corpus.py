"""Helpers for building small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc_rank doc_hash row row_no digest copies count first kept size queue content offset cuts "
    "seed item_id node component buckets lot label prediction address moment entry capture "
    "blocked n_tokens n_chars mix_position _salt _key_hash a.b"
).split()


def prose(seed: int, n_words: int, sentence_words: int = 9) -> str:
    """Generate sentences of random words. Different seeds produce non-overlapping text."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("abcdefghijklmnoprstué", k=6)) for _ in range(n_words)
    ]
    return " ".join(
        token + "." * (position % sentence_words == 0 or position == n_words)
        for position, token in enumerate(tokens, 1)
    )


def replace_words(text: str, positions: Iterable[int], marker: object = "") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{marker}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, duplicate rows, duplicate IDs and a long text with repeated content."""
    shared_text = prose(901, 80)
    long_text = prose(902, 40_000)
    return [
        (None, None),
        (None, None),
        (None, shared_text),
        (None, prose(903, 50)),
        (-5, ""),
        (900, " \t\n"),
        (901, shared_text),
        (901, shared_text),
        (902, prose(904, 60)),
        (902, prose(905, 60)),
        (903, "ÉCOLE 🧪 nul\0 中文。"),
        (904, f"{long_text} {long_text[:3000]} {shared_text}"),
        (2**62, "x"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def documents(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    empty_df = spark.createDataFrame([], schema)
    arrow_schema = empty_df.limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(empty_df.columns, row)) for row in rows], arrow_schema
    )
    return with_conflicting_columns(
        spark.createDataFrame(table, empty_df.schema).coalesce(3)
    )


def supplied(data_root: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_root}/sf0.01/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*[column.to_pylist() for column in table.columns]))


def sort_by_doc_id(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))
