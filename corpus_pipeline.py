"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct

from holdfast.execution import spread
from holdfast.llm import (
    language,
    mixing,
    packing,
    policies,
    secret_scan,
    simhash,
    tokens,
)
from holdfast.llm.columns import DOC_ID, TEXT
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace


def _wrap_rows_in_struct(docs: DataFrame, *top_level_cols: str) -> DataFrame:
    """Nest each row in a ``document`` struct so that operators cannot overwrite its columns."""
    return docs.select(*top_level_cols, struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the language identifier and fill in missing language labels."""
    predictions_df = language.predict_language(
        _wrap_rows_in_struct(spread(docs), TEXT), language.fit_identifier(docs)
    )
    labelled_doc = col("document").withField(
        "lang", coalesce("document.lang", "lang_pred")
    )
    return (
        predictions_df.filter(~col("rejected"))
        .select(labelled_doc.alias("document"))
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return simhash.drop_near_duplicates(spread(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``."""
    return secret_scan.redact(spread(docs)).withColumn(
        "n_chars", length(TEXT).cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default data mixture. A document appears once per epoch it is sampled in."""
    wrapped_df = _wrap_rows_in_struct(spread(docs), DOC_ID, TEXT, "lang", "source")
    wrapped_df = wrapped_df.withColumn("domain", policies.domain_of("source"))
    mixture_df = mixing.mix(
        wrapped_df, tokens.token_count(TEXT), policies.DEFAULT_MIXTURE_CONFIG
    )
    return mixture_df.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences."""
    return packing.pack(spread(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet."""
    workspace = Workspace(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents", [DOC_ID, TEXT, "lang", "source"])
    for name, stage in STAGES:
        docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs
