"""Counting quotient filters: compact, sorted multisets of fingerprints that merge without loss.

A fingerprint is split into a quotient, its leading bits, and a remainder. Only
remainders are stored, run by run in ascending order. One bit per quotient tells
whether it has a run, and one bit per slot whether a run ends there, so quotients
need not be stored. Counts above one stand beside the slots that they belong to.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class CountingFilter(NamedTuple):
    """``slots`` distinct fingerprints of ``bits`` bits and their counts."""

    bits: int
    quotient_bits: int
    slots: int
    occupied: bytes         # one bit per quotient: whether it has a run
    run_ends: bytes         # one bit per slot: whether it closes a run
    remainders: bytes       # as many whole bytes per slot as remainders need, in ascending order
    counted: bytes          # one bit per slot: whether its count exceeds one
    counts: bytes           # those counts, eight bytes each


def _packed(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(packed: bytes, number: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=number).astype(bool)


def build(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> CountingFilter:
    """A filter of ascending, distinct fingerprints below ``2 ** bits``."""
    quotient_bits = min(len(fingerprints).bit_length(), bits)
    low = np.uint64(bits - quotient_bits)
    quotients = (fingerprints >> low if bits > quotient_bits else fingerprints).astype(np.int64) if quotient_bits \
        else np.zeros(len(fingerprints), np.int64)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    remainders = fingerprints & np.uint64((1 << int(low)) - 1)
    width = -(-int(low) // 8)
    more = counts > 1
    return CountingFilter(
        bits, quotient_bits, len(fingerprints), _packed(occupied), _packed(np.diff(quotients, append=-1) != 0),
        remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(), _packed(more),
        counts[more].astype("<i8").tobytes())


def contents(held: CountingFilter) -> tuple[np.ndarray, np.ndarray]:
    """The ascending fingerprints of a filter and their counts."""
    low = held.bits - held.quotient_bits
    width = -(-low // 8)
    ends = np.flatnonzero(_flags(held.run_ends, held.slots))
    runs = np.flatnonzero(_flags(held.occupied, 1 << held.quotient_bits))
    quotients = np.repeat(runs, np.diff(ends, prepend=-1)).astype(np.uint64)
    padded = np.zeros((held.slots, 8), np.uint8)
    padded[:, :width] = np.frombuffer(held.remainders, np.uint8).reshape(held.slots, width)
    fingerprints = padded.view("<u8").ravel().astype(np.uint64)
    if held.quotient_bits:
        fingerprints |= quotients << np.uint64(low)
    counts = np.ones(held.slots, np.int64)
    counts[_flags(held.counted, held.slots)] = np.frombuffer(held.counts, "<i8")
    return fingerprints, counts


def merge(filters: list[CountingFilter]) -> CountingFilter:
    """One filter with the fingerprints of all and the sums of their counts.

    The filters may differ in size, but not in the bits of their fingerprints.
    """
    parts = [contents(held) for held in filters]
    fingerprints, counts = (np.concatenate(column) for column in zip(*parts))
    # The parts are sorted runs, which a stable sort merges.
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    starts = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[:len(fingerprints)])
    return build(fingerprints[starts], np.add.reduceat(counts, starts) if len(starts) else counts, filters[0].bits)
