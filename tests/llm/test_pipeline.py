"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from holdfast.sources.workspace import Workspace
from tests.llm.corpus import (
    reference_token_ids,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.samples import write_tables

# Fake credential for testing.
SECRET = "hunter2hunter2"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = load_sample_rows("documents")
    english = " ".join(row["text"] for row in rows if row["lang"] == "en")
    injected_texts = {
        901: None,
        902: "12345",
        903: "Это текст на другом языке. " * 20,
        904: english,
        905: english + " and",
        906: f"{english[5_000:5_900]} password={SECRET}",
    }
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ] + rows[:3]
    source_df = spark.read.parquet(
        f"{write_tables(tmp_path, documents=rows)}/documents.parquet"
    )
    docs_df = with_conflicting_columns(source_df)
    docs_df.write.parquet(str(tmp_path / "data" / "documents.parquet"))
    workspace = Workspace(spark, tmp_path / "out")
    chunks = corpus_pipeline.run(
        spark, str(tmp_path / "data"), workspace.root
    ).collect()

    stage_dfs = [workspace.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    lang_filtered, deduplicated, redacted, mixed = (
        stage_df.collect() for stage_df in stage_dfs
    )
    assert {row.score for row in mixed} == {row.epoch for row in mixed} == {"extra"}

    assert {
        row.doc_id: row.lang for row in lang_filtered if row.doc_id > 900
    } == dict.fromkeys([904, 905, 906], "en")
    assert len(lang_filtered) >= 0.97 * len(rows)
    assert {row.doc_id for row in deduplicated if row.doc_id > 900} == {904, 906}
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.8 * len(lang_filtered)
    )

    assert sorted(row.doc_id for row in redacted) == sorted(
        row.doc_id for row in deduplicated
    )
    assert all(
        SECRET not in row.text and row.n_chars == len(row.text) for row in redacted
    )
    assert set(mixed) < set(redacted) and len(mixed) > len(set(mixed))

    expected_token_counts = Counter()
    packed_token_counts = Counter()
    for row in mixed:
        expected_token_counts[row.doc_id] += len(reference_token_ids(row.text))
    for chunk in chunks:
        packed_token_counts[chunk.doc_id] += chunk.length
    assert packed_token_counts == expected_token_counts


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, documents=[])).isEmpty()
