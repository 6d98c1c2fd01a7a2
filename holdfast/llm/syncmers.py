"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer (a substring of ``k`` code points) is an anchor if its s-mer with the smallest hash is at
its start or end. Selection depends only on the k-mer itself, so a passage has the same anchors
regardless of its position, and consecutive anchors are at most ``k - s`` apart.

A fingerprint is the Base64-encoded anchor sequence: a four-byte hash and one-byte gap per anchor.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline_outer
from xxhash import xxh32_intdigest

from holdfast.errors import ConfigurationError
from holdfast.llm.columns import DOC_ID, TEXT, text_of
from holdfast.llm.workers import map_batches

ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
HASH_FACTOR = np.uint32(0x85EBCA6B)
CHARS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths. About 2 in ``k - s + 1`` k-mers are selected as anchors."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise ConfigurationError(
                "s must be positive, and k greater than s by 1 to 255"
            )


DEFAULT_SYNCMER_CONFIG = SyncmerConfig()


def fingerprint(
    text: Column | str, config: SyncmerConfig = DEFAULT_SYNCMER_CONFIG
) -> Column:
    """Compute a deterministic fingerprint of the full text, treating null as an empty string.

    A text too short to contain a syncmer, including an empty text, is hashed as a single anchor.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_encode(find_anchors(t, config)) for t in texts.to_pylist()], pa.string()
        )

    return map_batches(fingerprint_batch, "string", text_of(text))


def likeness(first: Column, second: Column) -> Column:
    """Return the fraction (0 to 1) of matching anchors, or null if either fingerprint is null.

    The n-th occurrence of a hash in one fingerprint is paired with its n-th in the other. A pair
    matches if its position shift is zero or equals that of another pair, as in a shared passage.
    """

    def decode(text: str) -> _AnchorIndex:
        return _AnchorIndex(np.frombuffer(base64.b64decode(text), ANCHOR_DTYPE))

    def score_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        scores = [decode(a).likeness(decode(b)) if a and b else None for a, b in pairs]
        return pa.array(scores, pa.float64())

    return map_batches(score_batch, "double", first, second)


def compare_texts(
    *texts: Column | str, config: SyncmerConfig = DEFAULT_SYNCMER_CONFIG
) -> Column:
    """Compute each text's ``fingerprint`` and its ``likeness`` to the first text in one pass."""
    entry_type = pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()})

    def compare_to_first(*row_texts: str) -> list[tuple[bytes, float]]:
        anchor_arrays = [find_anchors(text, config) for text in row_texts]
        reference = _AnchorIndex(anchor_arrays[0])
        scores = [
            1.0,
            *(reference.likeness(_AnchorIndex(other)) for other in anchor_arrays[1:]),
        ]
        return list(zip(map(_encode, anchor_arrays), scores, strict=True))

    def compare_batches(*batches: pa.Array) -> pa.Array:
        rows = map(compare_to_first, *(batch.to_pylist() for batch in batches))
        return pa.array(rows, pa.list_(entry_type))

    result_type = "array<struct<fingerprint: string, likeness: double>>"
    return map_batches(compare_batches, result_type, *map(text_of, texts))


def anchor_table(
    docs: DataFrame, config: SyncmerConfig = DEFAULT_SYNCMER_CONFIG
) -> DataFrame:
    """Return one ``doc_id``, ``position``, ``anchor`` row per anchor, for joining documents."""

    def extract_anchors(texts: pa.Array) -> pa.Array:
        anchor_arrays = [find_anchors(text, config) for text in texts.to_pylist()]
        positions = np.concatenate([_positions(anchors) for anchors in anchor_arrays])
        hashes = np.concatenate([anchors["hash"] for anchors in anchor_arrays]).astype(
            np.int64
        )
        entries = pa.StructArray.from_arrays(
            [positions, hashes], ["position", "anchor"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, anchor_arrays)]), entries
        )

    anchors = map_batches(
        extract_anchors, "array<struct<position: long, anchor: long>>", text_of(TEXT)
    )
    return docs.select(DOC_ID, inline_outer(anchors))


def find_anchors(text: str, config: SyncmerConfig) -> np.ndarray:
    """Return the text's closed syncmers in order, each with its offset from the previous one."""
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint32)]
    for offset in range(0, len(text) - config.k + 1, CHARS_AT_ONCE):
        chunk = text[offset : offset + CHARS_AT_ONCE + config.k - 1].encode("utf-32-le")
        smer_hashes = _mix_hashes(
            _widen_windows(np.frombuffer(chunk, "<u4"), 1, config.s, _combine_hashes)
        )
        minima = _widen_windows(smer_hashes, 1, config.k - config.s + 1, np.minimum)
        is_syncmer = (
            np.minimum(smer_hashes[: len(minima)], smer_hashes[-len(minima) :])
            == minima
        )
        indices = is_syncmer.nonzero()[0]
        starts.append(indices + offset)
        hashes.append(
            _widen_windows(smer_hashes, config.s, config.k, _combine_hashes)[indices]
        )

    positions = np.concatenate([[0], *starts])
    if len(positions) == 1:
        return np.array([(xxh32_intdigest(text.encode()), 0)], ANCHOR_DTYPE)
    anchors = np.empty(len(positions) - 1, ANCHOR_DTYPE)
    anchors["hash"], anchors["gap"] = (
        np.concatenate(hashes),
        positions[1:] - positions[:-1],
    )
    return anchors


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 15) * HASH_FACTOR


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mix_hashes(left) + right


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window aggregates of size ``width`` into ones of size ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _encode(anchors: np.ndarray) -> bytes:
    return base64.b64encode(anchors.tobytes())


def _positions(anchors: np.ndarray) -> np.ndarray:
    return anchors["gap"].cumsum(dtype=np.int64)


class _AnchorIndex:
    """A text's anchors, sorted by a unique composite key of hash and occurrence number."""

    def __init__(self, anchors: np.ndarray) -> None:
        entries = anchors["hash"].astype(np.int64) << 32 | _positions(anchors)
        entries.sort()
        self.positions = entries & 0xFFFFFFFF
        hashes = entries - self.positions
        self.keys = hashes + np.arange(len(hashes)) - hashes.searchsorted(hashes)

    def likeness(self, other: _AnchorIndex) -> float:
        """Return the Dice coefficient: twice the matching pairs over the total anchor count."""
        other_indices = np.minimum(
            other.keys.searchsorted(self.keys), len(other.keys) - 1
        )
        paired = other.keys[other_indices] == self.keys
        shifts = other.positions[other_indices[paired]] - self.positions[paired]
        nonzero_shifts = shifts[shifts != 0]
        n_unmatched = (
            np.count_nonzero(np.unique_counts(nonzero_shifts).counts == 1)
            if len(nonzero_shifts)
            else 0
        )
        return 2 * (len(shifts) - n_unmatched) / (len(self.keys) + len(other.keys))
