"""Corpus jobs, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from holdfast.execution import materialize, spread
from holdfast.llm import (
    language,
    main_text,
    mixing,
    packing,
    policies,
    secret_scan,
    simhash,
    syncmers,
    tokens,
    url_filter,
    vector_search,
    warc_reader,
    warc_writer,
)
from holdfast.llm.columns import DOC_ID, TEXT
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    columns = [DOC_ID, TEXT, *more]
    return read_table(spark, data_dir, "documents", columns).select(*columns)


def _read_pages(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    columns = ["page_id", "url", *more]
    return read_table(spark, data_dir, "pages", columns).select(*columns)


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    recipe: mixing.MixtureConfig = policies.DEFAULT_MIXTURE_CONFIG,
    vocabulary: tokens.Vocabulary = tokens.WORD_BPE,
) -> DataFrame:
    """Sample documents to the target mixture weights, returning one row per document and epoch."""
    docs = spread(_read_documents(spark, data_dir, "lang", "source"))
    docs = docs.withColumn("domain", policies.domain_of("source"))
    return mixing.reading_list(docs, tokens.token_count(TEXT, vocabulary), recipe)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    layout: packing.PackingConfig = packing.DEFAULT_PACKING_CONFIG,
    vocabulary: tokens.Vocabulary = tokens.WORD_BPE,
) -> DataFrame:
    """Pack document chunks into training sequences, with a checksum of each chunk's token ids."""
    chunks = packing.pack(
        spread(_read_documents(spark, data_dir)), layout, vocabulary, store=crc32
    )
    return chunks.withColumnRenamed("ids", "ids_crc32")


def identify_languages(
    spark: SparkSession,
    data_dir: str,
    sample: language.SampleLimits = language.DEFAULT_SAMPLE_LIMITS,
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    fold = crc32(col(DOC_ID).cast("string").cast("binary")) % 3
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = language.fit_identifier(docs.filter(~col("held_out")), sample)
    predictions = language.predict_language(spread(docs), model)
    return predictions.select(DOC_ID, "held_out", "lang_pred", "score", "rejected")


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    query_every: int = 50,
    scale: int = 256,
    search: vector_search.SearchConfig = vector_search.DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Run top-k inner product search for embeddings whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    vectors = embeddings.withColumn(
        "vector", vector_search.quantize("embedding", scale)
    )
    return vector_search.top_k(
        vectors.filter(col("vec_id") % query_every == 0), vectors, search
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    settings: simhash.SimHashConfig = simhash.DEFAULT_SIMHASH_CONFIG,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        spread(_read_documents(spark, data_dir)), settings
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def fingerprint_documents(
    spark: SparkSession,
    data_dir: str,
    shape: syncmers.SyncmerConfig = syncmers.DEFAULT_SYNCMER_CONFIG,
) -> DataFrame:
    """Compute each document's syncmer fingerprint for passage matching."""
    docs = spread(_read_documents(spark, data_dir))
    return docs.select(DOC_ID, syncmers.fingerprint(TEXT, shape).alias("fingerprint"))


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: warc_writer.ArchiveConfig = warc_writer.DEFAULT_ARCHIVE_CONFIG,
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and summarize the records."""
    archive_dir = Workspace(spark, output_dir).new_version("archives")
    warc_writer.write_archives(
        spread(_read_pages(spark, data_dir, "html")), archive_dir, layout
    )
    records = warc_reader.read_archives(spark, archive_dir).withColumns(
        {
            "page_id": warc_reader.header_field(warc_writer.PAGE_ID_FIELD).cast("long"),
            "payload_bytes": octet_length("payload").cast("long"),
            "payload_digest": sha2("payload", 256),
        }
    )
    summaries = materialize(records.drop("url", "fields", "payload"))
    payload_columns = ["payload_bytes", "payload_digest"]
    return warc_reader.with_originals(summaries, ["page_id", *payload_columns]).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "n_segments",
        "problem",
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = spread(_read_pages(spark, data_dir, "html"))
    text = main_text.main_text("html", main_text.fit_weights(pages))
    extracted = pages.select("page_id", "url", text.alias(TEXT))
    return extracted.withColumn("n_chars", length(TEXT).cast("long"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site rule, falling back to host keywords."""
    rules = url_filter.rule_table(spark, policies.SITE_RULES + policies.KEYWORD_RULES)
    is_site_rule = col("priority") == policies.SITE_PRIORITY
    return url_filter.classify_urls(_read_pages(spark, data_dir), rules).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("keyword"),
    )


def scan_secrets(
    spark: SparkSession,
    data_dir: str,
    test: secret_scan.EfficiencyTest = secret_scan.STANDARD_TEST,
) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values."""

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("found", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        entries = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(entries, ",")

    docs = spread(_read_documents(spark, data_dir))
    pattern_spans = F.filter("found", lambda span: span.kind != secret_scan.RANDOM)
    return docs.select(
        DOC_ID, secret_scan.secret_spans(TEXT, test).alias("found")
    ).select(
        DOC_ID,
        *map(count_secrets, secret_scan.PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        count_secrets(secret_scan.RANDOM),
    )
