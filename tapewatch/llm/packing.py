"""Pack documents into training sequences using harmonic bin packing.

A piece of length `n` belongs to class `capacity // n`, and a sequence of class `k` holds exactly
`k` pieces of that class (Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985). This needs
one open sequence per class and no coordination between tasks, so tokens are never shuffled.

On its own, this could leave up to half of a sequence as padding. To reduce that, a document that
underfills its slot is split: the first piece exactly fills a slot of the next class, and the
remainder is packed the same way.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    substring,
)

from tapewatch.llm.tokenizer import ID_TYPE, TextEncoder, TokenBatch, map_tokens

# Size class for sequences built by concatenating small and leftover pieces.
MIXED_SIZE_CLASS = 0

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = (
    "size_class int, n_tokens bigint, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)
_SEQUENCES_PER_BATCH = 512


@dataclass(frozen=True)
class PackingRule:
    """Sequence packing settings.

    Attributes:
        capacity: maximum number of token ids per sequence.
        classes: highest class with a fixed piece count; shorter pieces go to `MIXED_SIZE_CLASS`.
        max_waste: fraction of its slot that a piece may leave empty before it is split. At 1, only
            documents longer than the capacity are split to fit a class.
        pad_id: token id that pads a sequence to the capacity, unless its length is a power of two.
    """

    capacity: int = 2048
    classes: int = 16
    max_waste: float = 0.02
    pad_id: int = 0

    def __post_init__(self):
        if not 1 <= self.classes < self.capacity:
            raise ValueError("classes must be at least 1 and below the capacity")

    def piece_lengths(self, length: int) -> Iterator[int]:
        """Yield the lengths of the pieces that a document is split into."""
        while length:
            piece_length = min(length, self.capacity)
            size_class = self.capacity // piece_length
            slot_size = self.capacity // size_class
            if (
                size_class <= self.classes
                and piece_length < (1 - self.max_waste) * slot_size
            ):
                piece_length = self.capacity // (size_class + 1)
            yield piece_length
            length -= piece_length

    def padded_length(self, length: int) -> int:
        """Return the stored length, including padding, of a sequence with `length` token ids."""
        return length if length.bit_count() == 1 else self.capacity


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    rule: PackingRule = PackingRule(),
    stored: bool = False,
) -> DataFrame:
    """Tokenize and pack all documents so that each token belongs to exactly one piece.

    Every row is packed, even with a null or duplicate id, and empty text yields just the EOS token.
    Other columns are ignored. Set `stored` for documents read directly from a table to pack them in
    table order; otherwise each partition is sorted so that task retries are deterministic.

    Returns one row per sequence: a unique `sequence_id`, `size_class`, `n_tokens` without padding,
    the padded `ids` as little-endian unsigned 32-bit integers, and `pieces`. A piece has `doc_id`,
    `start` in the document, `length`, the document's `doc_tokens`, and `offset` in the sequence.
    """
    if not stored:
        documents = documents.select("doc_id", "text").sortWithinPartitions(
            "doc_id", "text"
        )
    sequences = map_tokens(
        documents, encoder, partial(_pack_partition, rule), _SEQUENCES_SCHEMA
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's `ids` and their `ids_crc32`."""
    ids = substring("ids", 4 * col("offset") + 1, 4 * col("length"))
    return sequences.select(
        "sequence_id", "size_class", "ids", inline("pieces")
    ).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        ids.alias("ids"),
    )


def _pack_partition(
    rule: PackingRule, batches: Iterator[TokenBatch]
) -> Iterator[pa.RecordBatch]:
    piece_type = pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))
    field_types = {"size_class": pa.int32(), "n_tokens": pa.int64(), "ids": pa.binary()}
    schema = pa.schema({**field_types, "pieces": pa.list_(piece_type)})
    rows = (
        _build_sequence_row(rule, *sequence)
        for sequence in _pack_pieces(rule, _split_into_pieces(rule, batches))
    )
    while batch := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _split_into_pieces(
    rule: PackingRule, batches: Iterator[TokenBatch]
) -> Iterator[_Piece]:
    for batch in batches:
        for doc_id, ids in zip(
            batch.doc_ids.to_pylist(), np.split(batch.ids, batch.bounds[1:-1])
        ):
            start = 0
            for length in rule.piece_lengths(len(ids)):
                # Copy so that a piece in an open sequence does not keep its whole batch in memory.
                yield _Piece(
                    doc_id, len(ids), start, ids[start : start + length].copy()
                )
                start += length


def _pack_pieces(
    rule: PackingRule, pieces: Iterable[_Piece]
) -> Iterator[tuple[int, list[_Piece]]]:
    """Yield each sequence as (size class, pieces). Only the last can be well below capacity."""
    open_sequences: dict[int, list[_Piece]] = defaultdict(list)
    free_space = rule.capacity

    def add_to_mixed_sequence(piece: _Piece) -> Iterator[tuple[int, list[_Piece]]]:
        nonlocal free_space
        while len(piece.ids):
            head = piece._replace(ids=piece.ids[:free_space])
            piece = piece._replace(
                start=piece.start + free_space, ids=piece.ids[free_space:]
            )
            open_sequences[MIXED_SIZE_CLASS].append(head)
            free_space -= len(head.ids)
            if free_space == 0:
                yield MIXED_SIZE_CLASS, open_sequences.pop(MIXED_SIZE_CLASS)
                free_space = rule.capacity

    for piece in pieces:
        size_class = rule.capacity // len(piece.ids)
        if size_class > rule.classes:
            yield from add_to_mixed_sequence(piece)
            continue
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield size_class, open_sequences.pop(size_class)

    for size_class in sorted(open_sequences.keys() - {MIXED_SIZE_CLASS}):
        for piece in open_sequences.pop(size_class):
            yield from add_to_mixed_sequence(piece)
    yield from open_sequences.items()


def _build_sequence_row(
    rule: PackingRule, size_class: int, pieces: list[_Piece]
) -> dict:
    ids = np.full(rule.capacity, rule.pad_id, ID_TYPE)
    piece_metadata, offset = [], 0
    for piece in pieces:
        ids[offset : offset + len(piece.ids)] = piece.ids
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    padded = ids[: rule.padded_length(offset)].tobytes()
    return {
        "size_class": size_class,
        "n_tokens": offset,
        "ids": padded,
        "pieces": piece_metadata,
    }
