"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are transposed in blocks of 64: each machine word (a bit plane) holds one bit position
for the whole block, with one lane per fingerprint. A probe is compared with a block plane by plane.
The 64 distance counters are also bit-sliced, one word per counter bit, and are accumulated with
carry-save adders. A comparison exits early once every lane exceeds the Hamming radius.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BITS = 64
LANES = 64
ALL_LANES = ~np.uint64(0)
PLANES_PER_STEP = 8
COMPARISONS_AT_ONCE = 8_192


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant bit first."""
    word_bytes = np.ascontiguousarray(words, "<u8").view(np.uint8)
    return np.unpackbits(word_bytes, bitorder="little").reshape(-1, BITS)


def to_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Lane ``i`` of ``planes[bit, block]`` holds that bit of fingerprint ``64 * block + i``.
    """
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def find_near_pairs(
    fingerprints: np.ndarray,
    ends: np.ndarray,
    radius: int,
    bit_order: Sequence[int] = range(BITS),
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` with Hamming distance at most ``radius``.

    ``bit_order`` should put the bits that are most likely to differ first.
    """
    planes = to_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    first_block = (indices + 1) // LANES
    n_blocks = np.where(indices + 1 < ends, (ends - 1) // LANES - first_block + 1, 0)
    end_offsets = np.cumsum(n_blocks)
    n_comparisons = n_blocks.sum()
    for start in range(0, n_comparisons, COMPARISONS_AT_ONCE):
        comparison_ids = np.arange(
            start, min(start + COMPARISONS_AT_ONCE, n_comparisons)
        )
        probes = np.searchsorted(end_offsets, comparison_ids, side="right")
        blocks = (
            first_block[probes]
            + comparison_ids
            - (end_offsets[probes] - n_blocks[probes])
        )
        first_lane = probes + 1 - blocks * LANES
        end_lane = ends[probes] - blocks * LANES
        lane_masks = _lane_mask_from(first_lane) & ~_lane_mask_from(end_lane)
        matched, match_masks = _compare(
            fingerprints[probes], planes, blocks, lane_masks, radius, bit_order
        )
        rows, lanes = np.nonzero(unpack_bits(match_masks))
        yield probes[matched[rows]], blocks[matched[rows]] * LANES + lanes


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    shifted = ALL_LANES << np.clip(lane, 0, LANES - 1).astype(np.uint64)
    return np.where(lane < LANES, shifted, np.uint64(0))


def _carry_save(
    a: np.ndarray, b: np.ndarray, c: np.ndarray | int = 0
) -> tuple[np.ndarray, ...]:
    """Add up to three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _compare(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
    bit_order: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block selected by ``lane_masks``.

    Return the indices of comparisons with a match within ``radius``, and their matching lane masks.
    """
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    bias = (1 << radius.bit_length()) - 1 - radius
    counter_planes = [
        np.full(len(probes), ALL_LANES if bias >> level & 1 else 0, np.uint64)
        for level in range(radius.bit_length())
    ]
    active = np.arange(len(probes))
    for start in range(0, BITS, PLANES_PER_STEP):
        bits = bit_order[start : start + PLANES_PER_STEP]
        carries = [
            planes[bit][blocks] ^ (probes >> bit & 1) * ALL_LANES for bit in bits
        ]
        for level in range(len(counter_planes)):
            addends, carries = carries, []
            for i in range(0, len(addends), 2):
                counter_planes[level], carry = _carry_save(
                    counter_planes[level], *addends[i : i + 2]
                )
                carries.append(carry)
        lane_masks = lane_masks & ~np.bitwise_or.reduce(carries)

        nonzero = np.flatnonzero(lane_masks)
        active, probes, blocks, lane_masks = (
            active[nonzero],
            probes[nonzero],
            blocks[nonzero],
            lane_masks[nonzero],
        )
        counter_planes = [plane[nonzero] for plane in counter_planes]
        if not len(nonzero):
            break
    return active, lane_masks
