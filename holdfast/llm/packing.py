"""Pack tokenized documents into fixed-length sequences with little padding.

Spark splits the documents into pieces and builds a histogram of their lengths. The histogram, whose
size is bounded by the sequence length, is solved as a cutting-stock problem. Each piece is then
ranked within its slot size, and the rank determines its packing pattern and sequence. Token ids
are not shuffled until their positions have been assigned.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    rpad,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.errors import ConfigurationError
from holdfast.execution import materialize
from holdfast.llm.columns import DOC_ID, TEXT
from holdfast.llm.cutting_stock import Pattern, plan_patterns
from holdfast.llm.tokens import ID_BYTES, WORD_BPE, Vocabulary, token_chunks
from holdfast.operators.ordering import with_rank

# Round lengths up to eight significant bits: 768 slot sizes up to 4096, each wasting under 0.8%.
SLOT_BITS = 8
MAX_HALVINGS = 5


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and the padding ratio above which documents are split into smaller pieces."""

    length: int = 4096
    max_padding: float = 0.02
    seed: int = 42

    def __post_init__(self) -> None:
        if self.length < 1 or not 0 <= self.max_padding < 1:
            raise ConfigurationError(
                "length must be positive, and max_padding from 0 to below 1"
            )


DEFAULT_PACKING_CONFIG = PackingConfig()


def pack(
    docs: DataFrame,
    config: PackingConfig = DEFAULT_PACKING_CONFIG,
    vocabulary: Vocabulary = WORD_BPE,
    store: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Split documents into pieces and assign each piece a sequence and an offset.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (binary), ``doc_tokens``, ``sequence_id``
    (from 0) and ``offset`` (contiguous from 0). ``store`` can reduce the ids, e.g. to a checksum.

    Documents are split only at multiples of the sequence length, unless the resulting padding
    exceeds ``max_padding``. In that case, the maximum piece length is repeatedly halved.

    Null and empty texts produce one piece containing the end token. Every row is packed, including
    duplicates and rows with null ids. Other columns are ignored, and empty input returns no rows.
    """
    pieces = _split_documents(docs, config.length, vocabulary, store)
    histogram = dict(pieces.groupBy("length").count().collect())
    max_length, plan = _choose_max_piece_length(histogram, config)
    if max_length < config.length:
        pieces = _split_documents(docs, max_length, vocabulary, store)
    return pieces.join(_assign_positions(pieces, plan, config), "piece").select(
        DOC_ID, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(
    pieces: DataFrame, length: int = DEFAULT_PACKING_CONFIG.length, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, piece ``offsets`` and ``n_tokens``.

    Sequences are padded to ``length`` unless their token count is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        col("parts.offset").alias("offsets"),
        "n_tokens",
    )


def _split_documents(
    docs: DataFrame,
    max_length: int,
    vocabulary: Vocabulary,
    store: Callable[[Column], Column] | None,
) -> DataFrame:
    """Materialize pieces of at most ``max_length`` tokens, each with a unique ``piece`` id."""

    def count_ids(ids: Column) -> Column:
        return (octet_length(ids) / ID_BYTES).cast("long")

    chunks, ids = col("runs"), col("ids")
    tokenized = docs.select(
        DOC_ID, token_chunks(TEXT, max_length, vocabulary).alias("runs")
    )
    doc_tokens = (size(chunks) - 1).cast("long") * max_length + count_ids(
        element_at(chunks, -1)
    )
    pieces = tokenized.withColumn("doc_tokens", doc_tokens).select(
        DOC_ID, "doc_tokens", posexplode_outer(chunks).alias("run", "ids")
    )
    return materialize(
        pieces.select(
            monotonically_increasing_id().alias("piece"),
            DOC_ID,
            (col("run").cast("long") * max_length).alias("start"),
            count_ids(ids).alias("length"),
            "doc_tokens",
            xxhash64(DOC_ID, "run", ids).alias("content"),
            (store(ids) if store else ids).alias("ids"),
        )
    )


def _slot_size(length: int, capacity: int) -> int:
    step = 1 << max((length - 1).bit_length() - SLOT_BITS, 0)
    return min(math.ceil(length / step) * step, capacity)


def _choose_max_piece_length(
    histogram: Mapping[int, int], config: PackingConfig
) -> tuple[int, list[Pattern]]:
    """Return the largest piece length that meets the padding limit, along with its plan.

    If no candidate meets the limit, return the one with the least padding.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    max_sequences = math.ceil(total_tokens / config.length / (1 - config.max_padding))
    best, best_n_sequences = None, math.inf
    for halvings in range(MAX_HALVINGS + 1):
        max_length = max(config.length >> halvings, 1)
        slot_counts = Counter()
        for length, count in histogram.items():
            n_full, remainder = divmod(length, max_length)
            slot_counts[_slot_size(max_length, config.length)] += n_full * count
            slot_counts[_slot_size(remainder, config.length)] += (
                count if remainder else 0
            )
        plan = plan_patterns(+slot_counts, config.length)
        n_sequences = sum(pattern.runs for pattern in plan)
        if n_sequences < best_n_sequences:
            best = (max_length, plan)
            best_n_sequences = n_sequences
        if best_n_sequences <= max_sequences:
            break
    return best


def _slot_ranges(spark: SparkSession, plan: Sequence[Pattern]) -> DataFrame:
    """Build a lookup table from rank ranges to patterns, with a few rows per slot size."""
    columns = ["slot", "first_rank", "last_rank", "first_sequence", "runs"]
    ranges = []
    assigned = Counter()
    first_sequence = 0
    for slot_counts, runs in plan:
        for slot, per_sequence in slot_counts.items():
            values = (
                slot,
                assigned[slot] + 1,
                assigned[slot] + per_sequence * runs,
                first_sequence,
                runs,
            )
            ranges.append(dict(zip(columns, values, strict=True)))
            assigned[slot] += per_sequence * runs
        first_sequence += runs
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    return spark.createDataFrame(pa.Table.from_pylist(ranges, schema))


def _assign_positions(
    pieces: DataFrame, plan: Sequence[Pattern], config: PackingConfig
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``piece``."""
    slot_sizes = [
        _slot_size(length, config.length) for length in range(config.length + 1)
    ]
    slot = from_json(lit(json.dumps(slot_sizes)), "array<long>")[
        col("length").cast("int")
    ]
    sort_key = xxhash64(lit(config.seed), "content")
    unranked = pieces.select(
        "piece", "length", slot.alias("slot"), sort_key.alias("draw")
    )
    ranked = with_rank(unranked, ["slot"], [col("draw"), col("piece")])

    assigned = ranked.join(broadcast(_slot_ranges(pieces.sparkSession, plan)), "slot")
    assigned = assigned.filter(col("rank").between(col("first_rank"), col("last_rank")))
    # Assign ranks round-robin so that duplicates of a document go to different sequences.
    sequence_index = (col("rank") - col("first_rank")) % col("runs")
    assigned = assigned.withColumn(
        "sequence_id", col("first_sequence") + sequence_index
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("slot"), "rank")
    )
    return assigned.select(
        "piece", "sequence_id", (end_offset - col("length")).alias("offset")
    )
