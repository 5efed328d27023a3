"""Simple-8b encoding of token ids, based on Anh and Moffat, "Index compression using 64-bit words".

The top four bits of a word are its *selector*, which gives the count and bit width of the ids
packed into the other sixty, least significant bits first. Ids are encoded in word-aligned blocks of
``BLOCK_IDS``, so any range can be decoded independently and encoding is vectorized across blocks.

A single large id would increase the bit width of every id in its word. Ids at or above
``escape_threshold`` are therefore *escaped*: they are packed as 0 and stored in a separate array.
All other ids are packed as ``id + 1``.
"""

from dataclasses import dataclass

import numpy as np

from siftmill.llm.batches import sizes_to_offsets

# Ids per word and bits per id, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

BLOCK_IDS = 1024

# Guarantees at least four ids per word, except in the last word of a block.
ESCAPE_THRESHOLD = 2**15 - 1

_BLOCK_END_SENTINEL = 255


@dataclass(frozen=True)
class PackedIds:
    """Encoded ids. Block ``b`` starts at ``word_offsets[b]`` and ``escape_offsets[b]``."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids at ``[start, stop)``, decoding only the blocks that contain them."""
        num_blocks = len(self.word_offsets) - 1
        stop = num_blocks * BLOCK_IDS if stop is None else stop
        start_block = min(start // BLOCK_IDS, num_blocks)
        end_block = min(-(-stop // BLOCK_IDS), num_blocks)
        values = _unpack(
            self.words[self.word_offsets[start_block] : self.word_offsets[end_block]]
        )
        escape_indices = np.flatnonzero(values == 0)
        values -= 1
        values[escape_indices] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return values[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def encode(ids: np.ndarray, escape_threshold: int = ESCAPE_THRESHOLD) -> PackedIds:
    """Encode unsigned ids of up to 32 bits, greedily packing as many as fit into each word."""
    escape_indices = np.flatnonzero(ids >= min(escape_threshold, 2**32 - 1))
    values = ids.astype(np.uint32)
    values += 1
    values[escape_indices] = 0

    selectors = _choose_selectors(values)
    word_starts = _find_word_starts(selectors, len(values))
    word_selectors = selectors[word_starts]
    words = np.empty(len(word_starts), "<u8")
    for selector in np.flatnonzero(np.bincount(word_selectors)).tolist():
        word_indices = np.flatnonzero(word_selectors == selector)
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), selector << 60, np.uint64)
        for slot in range(COUNTS[selector]):
            packed |= (
                values[slot:].take(starts).astype(np.uint64) << slot * WIDTHS[selector]
            )
        words[word_indices] = packed

    block_offsets = np.arange(0, len(values) + BLOCK_IDS, BLOCK_IDS)
    return PackedIds(
        words,
        ids[escape_indices],
        word_starts.searchsorted(block_offsets),
        escape_indices.searchsorted(block_offsets),
    )


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most ids into a word starting there.

    If a run of ids fits in a word then any prefix does too, so counting the selectors that fit is
    sufficient.
    """
    num_blocks = -(-len(values) // BLOCK_IDS)
    widths = np.full(num_blocks * BLOCK_IDS, _BLOCK_END_SENTINEL, np.uint8)
    widths[: len(values)] = _bit_lengths(values)
    max_widths = widths.reshape(num_blocks, BLOCK_IDS)
    selectors = np.full(max_widths.shape, len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        count_delta = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-count_delta], max_widths[:, count_delta:]
        )
        fits = max_widths <= WIDTHS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16):
        values = values | (values >> shift)
    return np.bitwise_count(values)


def _find_word_starts(selectors: np.ndarray, num_values: int) -> np.ndarray:
    """Return the position of each word's first id, scanning all blocks in lockstep."""
    counts = np.array(COUNTS)
    is_start = np.zeros(num_values, bool)
    positions = np.arange(0, num_values, BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[selectors[positions]]
        positions = positions[(positions % BLOCK_IDS != 0) & (positions < num_values)]
    return np.flatnonzero(is_start)


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    offsets = sizes_to_offsets(np.array(COUNTS)[selectors])
    values = np.empty(offsets[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        starts = offsets[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            values[slot:][starts] = (
                (packed >> slot * width) & (2**width - 1)
            ).astype(np.uint32)
    return values
