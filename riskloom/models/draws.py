"""Seeded sampling for boosting. Matches `GBTClassifier`, so a seed gives the same model with either implementation."""

import math
import struct
from collections.abc import Iterator, Mapping

from riskloom.functions.sql import literal

_INT, _LONG = 2**32, 2**64


def _to_signed_int32(bits: int) -> int:
    return (bits + _INT // 2) % _INT - _INT // 2


def _murmur3(value: int, state: int) -> int:
    for word in struct.unpack("<2I", (value % _LONG).to_bytes(8)):
        word = word * 0xCC9E2D51 % _INT
        state ^= (word << 15 | word >> 17) * 0x1B873593 % _INT
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) % _INT
    state ^= 8
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier % _INT
    return state


def _xorshift(seed: int) -> Iterator[int]:
    low = _murmur3(seed, 0x3C074A61)
    state = _murmur3(seed, low) << 32 | low
    while True:
        state ^= (state << 21) % _LONG
        state ^= state >> 35
        state ^= (state << 4) % _LONG
        yield state


def _generate_uniforms(seed: int) -> Iterator[float]:
    states = _xorshift(seed)
    return (
        (high % 2**26 * 2**27 + low % 2**27) / 2**53
        for high, low in zip(states, states)
    )


def generate_child_seeds(seed: int) -> Iterator[int]:
    """Yield a derived seed for each table partition or tree node."""
    state = seed ^ 0x5DEECE66D
    while True:
        high = (state * 0x5DEECE66D + 11) % 2**48
        state = (high * 0x5DEECE66D + 11) % 2**48
        yield _to_signed_int32(high >> 16) * _INT + _to_signed_int32(state >> 16)


def sample_features(num_features: int, fraction: float, seed: int) -> list[int]:
    """Reservoir-sample a node's candidate split features and return them in tie-breaking order."""
    reservoir = list(range(math.ceil(fraction * num_features)))
    for feature, uniform in zip(
        range(len(reservoir), num_features), _generate_uniforms(seed)
    ):
        if (slot := int(uniform * (feature + 1))) < len(reservoir):
            reservoir[slot] = feature
    return reservoir


def sample_row_ids(
    partition_sizes: Mapping[int, int], fraction: float, seed: int
) -> Iterator[int]:
    """Gap-sample a small fraction of each partition's rows and yield their `monotonically_increasing_id` values."""
    for partition, partition_seed in zip(
        range(max(partition_sizes) + 1),
        generate_child_seeds(_to_signed_int32(next(_xorshift(seed)))),
    ):
        offset = -1
        for uniform in _generate_uniforms(partition_seed):
            offset += 1 + int(math.log(max(uniform, 5e-11)) / math.log1p(-fraction))
            if offset >= partition_sizes.get(partition, 0):
                break
            yield partition << 33 | offset


def subsample_bitmask(trees: range, fraction: float, seed: int) -> str:
    """Build a SQL bitmask expression with one bit per tree, set if the row is in that tree's subsample."""
    if fraction >= 1:
        return str(2 ** len(trees) - 1)
    return " + ".join(
        f"IF(rand({seed + tree + 1}L) < {literal(fraction)}, {2**bit}, 0)"
        for bit, tree in enumerate(trees)
    )
