"""Length-limited canonical Huffman coding, vectorized over arrays of token ids."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tapewatch.llm.arrays import lengths_to_offsets, ranges

# A codeword must fit in a 32-bit read from its first byte; the lookup table has 2**bits entries.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length for each id, limited to `max_bits`. Unused ids get 0.

    Uses the package-merge algorithm of Larmore and Hirschberg, "A Fast Algorithm for Optimal
    Length-Limited Huffman Codes" (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} different ids in at most {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaf_masks, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[ids_by_count], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class Blocks(NamedTuple):
    """Block layout: each block's `document` index, `start` offset in that document, and `size`."""

    document: np.ndarray
    start: np.ndarray
    size: np.ndarray
    per_document: np.ndarray


def split_into_blocks(lengths: np.ndarray, block_size: int) -> Blocks:
    """Split documents of the given lengths into blocks of at most `block_size` ids."""
    block_counts = -(-lengths // block_size)
    doc_indices = np.repeat(np.arange(len(lengths)), block_counts)
    starts = ranges(np.zeros_like(block_counts), block_counts) * block_size
    return Blocks(
        doc_indices,
        starts,
        np.minimum(lengths[doc_indices] - starts, block_size),
        block_counts,
    )


class EncodedDocuments(NamedTuple):
    """Encoded bytes, with the document boundaries and the bit offset of every id."""

    payload: np.ndarray
    bounds: np.ndarray
    bit_offsets: np.ndarray


class CanonicalCode:
    """Canonical Huffman code built from code lengths. Codewords are ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        entry_counts = 1 << (self._bits - lengths[ids].astype(np.int64))
        # Codewords are left-aligned in 64 bits.
        self._words = np.zeros(len(lengths), np.uint64)
        self._words[ids] = lengths_to_offsets(entry_counts)[:-1].astype(np.uint64) << (
            64 - self._bits
        )
        # Lookup tables map the next input bits to the id and length of their leading codeword.
        self._table_ids = np.repeat(ids.astype(np.uint32), entry_counts)
        self._table_lengths = np.repeat(lengths[ids], entry_counts)

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> EncodedDocuments:
        """Encode non-empty documents, most significant bit first. Each document is byte-aligned."""
        bit_widths = self.lengths[ids].astype(np.int64)
        doc_bits = np.add.reduceat(bit_widths, bounds[:-1])
        bit_widths[bounds[1:] - 1] += -doc_bits % 8
        offsets = lengths_to_offsets(bit_widths)
        byte_bounds = offsets[bounds] >> 3
        offsets = offsets[:-1]

        # A codeword starts in one 32-bit word and may overflow into the next.
        word_idx = offsets >> 5
        group_starts = np.concatenate(
            [[0], np.flatnonzero(word_idx[1:] != word_idx[:-1]) + 1]
        )
        shifted = self._words[ids] >> (offsets & 31).view(np.uint64)
        merged = np.bitwise_or.reduceat(shifted, group_starts)
        buffer = np.zeros(byte_bounds[-1] // 4 + 2, np.uint32)
        buffer[word_idx[group_starts]] = merged >> 32
        buffer[word_idx[group_starts] + 1] |= merged.astype(np.uint32)
        return EncodedDocuments(
            buffer.astype(">u4").view("u1")[: byte_bounds[-1]], byte_bounds, offsets
        )

    def decode(
        self, payload: np.ndarray, block_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that start at the given bit offsets and contain `sizes` ids.

        Blocks are independent, so they are decoded in lockstep with one table lookup per id.
        """
        n_steps = int(sizes.max())
        first_byte = block_offsets.min() >> 3
        last_byte = (block_offsets.max() + n_steps * self._bits) >> 3
        padded = np.zeros(last_byte - first_byte + 4, np.uint8)
        chunk = payload[first_byte : first_byte + len(padded)]
        padded[: len(chunk)] = chunk
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )

        offsets = block_offsets - 8 * first_byte
        ids = np.empty((n_steps, len(sizes)), np.uint32)
        for step in range(n_steps):
            lookahead = word_at_byte[offsets >> 3] >> (32 - self._bits - (offsets & 7))
            lookahead &= (1 << self._bits) - 1
            ids[step] = self._table_ids[lookahead]
            offsets += self._table_lengths[lookahead]
        return ids.T[np.arange(n_steps) < sizes[:, None]]
