"""Language identification, trained on the labelled subset of a corpus."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from holdfast.execution import materialize, with_expensive_columns
from holdfast.llm import subwords
from holdfast.llm.columns import TEXT, text_of
from holdfast.llm.subwords import SubwordClassifier, TrainingConfig
from holdfast.llm.workers import map_batches
from holdfast.operators.joins import join_lookup_table, get_unused_column_name

UNDETERMINED = "und"
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "rejected": "boolean"}


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of whole texts and total characters in the training sample."""

    texts: int = 4_000
    chars: int = 3_000_000


DEFAULT_SAMPLE_LIMITS = SampleLimits()
DEFAULT_TRAINING_CONFIG = TrainingConfig()


def fit_identifier(
    labelled_docs: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> SubwordClassifier | None:
    """Train a language classifier on a bounded sample of ``text`` and ``lang``.

    Returns None if no row has both a label and text containing a letter.

    The sample depends only on row content, is deduplicated, and gives rare and frequent languages
    the same quota. A text that exceeds its language's remaining character quota uses any budget
    left over by the other languages, or is skipped.
    """
    valid_docs = labelled_docs.select("lang", text_of(TEXT).alias(TEXT))
    valid_docs = valid_docs.filter(col("lang").isNotNull() & col(TEXT).rlike(r"\p{L}"))
    valid_docs = valid_docs.withColumn(
        "ticket", xxhash64(lit(config.seed), "lang", TEXT)
    )
    keys = _draw_sample_keys(valid_docs, limits)
    if not keys:
        return None

    keys_df = broadcast(
        labelled_docs.sparkSession.createDataFrame(pa.table({"ticket": keys}))
    )
    texts_by_language = defaultdict(list)
    for _, language, text in sorted(
        valid_docs.join(keys_df, "ticket").distinct().collect()
    ):
        texts_by_language[language].append(text)
    return subwords.fit(texts_by_language, config)


def _draw_sample_keys(docs: DataFrame, limits: SampleLimits) -> list[int]:
    entries = materialize(
        docs.select("ticket", "lang", length(TEXT).alias("size")).distinct()
    )
    entries = join_lookup_table(
        entries, entries.groupBy("lang").count(), {"lang": col("lang")}
    )
    approx_rank_in_language = F.abs(col("ticket") / 2.0**63) * col("count")
    # Without this filter, every task would return a full sample's worth of rows.
    candidates = entries.filter(approx_rank_in_language <= 2 * limits.texts)
    sampled_rows = candidates.orderBy(approx_rank_in_language, "ticket").take(
        limits.texts
    )
    return _select_keys_within_budget(sampled_rows, limits.chars)


def _select_keys_within_budget(
    sampled_rows: Sequence[Row], char_budget: int
) -> list[int]:
    """Fill each language's quota first, so that long texts in one can't crowd out another."""
    quota = char_budget // max(len({row.lang for row in sampled_rows}), 1)
    used_chars = Counter()
    within_quota = []
    over_quota = []
    for row in sampled_rows:
        if used_chars[row.lang] + row.size <= quota:
            used_chars[row.lang] += row.size
            within_quota.append(row)
        else:
            over_quota.append(row)

    keys = []
    # Languages whose texts all exceed the quota get priority for the remaining budget.
    for row in within_quota + sorted(
        over_quota, key=lambda row: used_chars[row.lang] > 0
    ):
        if row.size <= char_budget:
            keys.append(row.ticket)
            char_budget -= row.size
    return keys


def predict_language(docs: DataFrame, model: SubwordClassifier | None) -> DataFrame:
    """Add or replace ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    Predictions depend only on the full text, so identical texts get identical results; ties are
    broken by label order. A text is rejected, but keeps its predicted label, if the score is below
    the model's threshold or too many subwords are out of vocabulary (e.g. an unseen script).

    Null text, text without letters, and all text when there is no model are labelled ``und`` with
    score 0 and rejected. No rows are dropped, and empty input produces empty output.
    """

    def predict_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        rows = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
        if model and rows:
            labels[rows], scores[rows], rejected[rows] = model.predict(
                [texts[i] for i in rows]
            )
        fields = [pa.array(labels, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(fields, list(_PREDICTION_FIELDS))

    pred_col = get_unused_column_name("_verdict", docs)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _PREDICTION_FIELDS.items())
    scored = with_expensive_columns(
        docs, {pred_col: map_batches(predict_batch, schema, text_of(TEXT))}
    )
    return scored.withColumns(
        {name: col(pred_col)[name] for name in _PREDICTION_FIELDS}
    ).drop(pred_col)
