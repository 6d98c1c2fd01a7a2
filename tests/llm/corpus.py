"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from holdfast.llm.tokens import WORD_BPE, vocabulary_path
from holdfast.operators.reshape import create_local_dataframe
from tests.samples import Record, sample_dir

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_key _salt _member _stays _reads _verdict address content count epoch fingerprint group host "
    "ids length member n_tokens payload piece rank root rule score tokens verdict"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate a string of random pronounceable words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's columns or need escaping."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with the conflicting columns added."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


def load_sample_rows(table_name: str, scale: str = "sf0.001") -> list[Record]:
    """Load a sample table as a list of records."""
    return pq.read_table(Path(sample_dir(scale), f"{table_name}.parquet")).to_pylist()


@cache
def _load_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(file))


def reference_token_ids(text: str | None, vocabulary=WORD_BPE) -> list[int]:
    """Encode a document directly with the tokenizer and append the end token ID."""
    encoding = _load_tokenizer(vocabulary.file).encode(
        text or "", add_special_tokens=False
    )
    return [*encoding.ids, vocabulary.end_id]
