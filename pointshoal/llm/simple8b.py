"""Vectorized Simple-8b encoding of token ids (Anh and Moffat, "Index Compression Using 64-Bit Words", 2010).

The top four bits of a word select how many values are packed into the other 60. Ids are stored as ``id + 1``, with 0
reserved as an escape code: rare large ids are appended to the end of their block so that they don't widen neighboring
slots. Words never span block boundaries, so decoding can start at any block.
"""

from __future__ import annotations

import numpy as np

# Values per word and bit width for each selector. Zero-width selectors encode runs of ones.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
PAYLOAD_BITS = 60
WORD_TYPE = np.dtype("<u8")


def encode_blocks(
    ids: np.ndarray, block_size: int, escape_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 ids in blocks of ``block_size``. Return the packed words and the word offsets of the block boundaries."""
    escaped_indices = np.flatnonzero(ids >= escape_threshold)
    slots = ids + np.uint32(1)
    slots[escaped_indices] = 0
    bounds = np.r_[0 : len(ids) : block_size, len(ids)]
    values = np.insert(
        slots,
        bounds[escaped_indices // block_size + 1],
        ids[escaped_indices] - np.uint32(escape_threshold),
    )
    return _pack(values, bounds + escaped_indices.searchsorted(bounds))


def decode_blocks(
    words: np.ndarray,
    offsets: np.ndarray,
    block_sizes: np.ndarray,
    escape_threshold: int,
) -> np.ndarray:
    """Decode consecutive blocks into ids, given the word ``offsets`` of their boundaries and the number of ids in each."""
    values, value_offsets = _unpack(words)
    section_lengths = np.stack(
        [block_sizes, np.diff(value_offsets[offsets]) - block_sizes], axis=1
    )
    is_slot = np.repeat(
        np.tile([True, False], len(block_sizes)), section_lengths.ravel()
    )
    slots = values[is_slot]
    ids = slots - np.uint32(1)
    ids[slots == 0] = values[~is_slot] + np.uint32(escape_threshold)
    return ids


def _pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack as many values as fit into each word. Each iteration advances all blocks by one word."""
    selectors = _choose_selectors(values, bounds)
    is_word_start = np.zeros(len(values), dtype=bool)
    cursors, block_ends = bounds[:-1], bounds[1:]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
        cursors, block_ends = (
            cursors[cursors < block_ends],
            block_ends[cursors < block_ends],
        )
    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = selectors.astype(WORD_TYPE) << PAYLOAD_BITS
    for selector, bits in enumerate(SELECTOR_BITS):
        if bits and len(word_indices := np.flatnonzero(selectors == selector)):
            starts, slots = word_starts[word_indices], range(SELECTOR_COUNTS[selector])
            words[word_indices] |= sum(
                values[starts + slot].astype(WORD_TYPE) << slot * bits for slot in slots
            )
    return words, word_starts.searchsorted(bounds)


def _choose_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values without crossing a block boundary."""
    remaining = np.minimum(
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(values)),
        SELECTOR_COUNTS[0],
    ).astype(np.uint8)
    max_bits = np.frexp(values)[1].astype(np.uint8) ^ (values <= 1)
    selectors = np.full(len(values), len(SELECTOR_BITS) - 1, dtype=np.uint8)
    for selector in reversed(range(len(SELECTOR_BITS) - 1)):
        shift = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_bits = np.maximum(max_bits[:-shift], max_bits[shift:])
        selectors[: len(max_bits)] -= (max_bits <= SELECTOR_BITS[selector]) & (
            remaining[: len(max_bits)] >= int(SELECTOR_COUNTS[selector])
        )
    return selectors


def _unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked values and the offset at which each word's values start."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    value_offsets = np.r_[0, SELECTOR_COUNTS[selectors].cumsum()]
    values = np.ones(value_offsets[-1], dtype=np.uint32)
    for selector, bits in enumerate(SELECTOR_BITS):
        if bits and len(word_indices := np.flatnonzero(selectors == selector)):
            starts = value_offsets[word_indices]
            payloads = words[word_indices]
            for slot in range(SELECTOR_COUNTS[selector]):
                values[starts + slot] = payloads >> slot * bits & (1 << bits) - 1
    return values, value_offsets
