"""Tokenize text with a pretrained vocabulary from the `tokenizers` library.

The library spends most of its time re-encoding words it has already seen. To avoid that, texts are
split into *pieces* at boundaries that no token crosses, each distinct piece is encoded once, and
the token ids are reassembled with Arrow. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tapewatch.llm.arrays import from_binary, rebatch, to_binary
from tapewatch.llm.text import select_id_and_text

ID_TYPE = "<u4"

_BATCH_BYTES = 10 << 20
_PIECES_PER_CALL = 2_000

# Covers every kind of split point. If splitting changes its encoding, splitting is disabled.
_PROBE_TEXT = "One of the words, e.g.  two.\nIt's 3.5 km...\n\n Über\tdas, é  x ,y.com"


class TokenBatch(NamedTuple):
    """Concatenated token `ids` for a batch of documents, with document offsets in `bounds`."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


class TextEncoder:
    """Encodes texts without special tokens and appends `end_id` to each.

    Caches the token ids of up to roughly `memory` pieces, evicting the least frequently used.
    """

    def __init__(self, vocabulary_file: str, end_id: int, memory: int = 1_200_000):
        self.end_id = end_id
        self._memory = memory
        self._tokenizer = Tokenizer.from_str(
            Path(vocabulary_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)
        self._cuts_texts = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_texts = (
            self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must not be null."""
        data, text_offsets = from_binary(texts)
        is_split_point = (
            _find_safe_split_points(data)
            if self._cuts_texts
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        ids, piece_offsets = from_binary(
            self._look_up(to_binary(data, split_points)), ID_TYPE
        )
        # Arrow would otherwise retain the lookup's large hash table, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        offsets = piece_offsets[np.searchsorted(split_points, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes, encoding and caching any cache misses."""
        if len(self._pieces) > self._memory:
            most_frequent = np.argsort(-self._uses)[: self._memory // 2]
            self._pieces = self._pieces.take(most_frequent)
            self._piece_ids = self._piece_ids.take(most_frequent)
            self._uses = self._uses[most_frequent]
        num_cached = len(self._pieces)
        # Dictionary entries are ordered by first appearance, so cached pieces keep their indices.
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._pieces, pieces]))
        self._pieces, indices = (
            dict_encoded.dictionary,
            dict_encoded.indices[num_cached:],
        )
        batch_starts = range(num_cached, len(self._pieces), _PIECES_PER_CALL)
        new_ids = [
            self._encode_each(self._pieces[i : i + _PIECES_PER_CALL])
            for i in batch_starts
        ]
        self._piece_ids = pa.concat_arrays([self._piece_ids, *new_ids])
        use_counts = np.bincount(indices.to_numpy(), minlength=len(self._pieces))
        use_counts[:num_cached] += self._uses
        self._uses = use_counts
        return self._piece_ids.take(indices)

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        strings = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return to_binary(ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy())


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 `data` where a new token must start.

    A token starts before a space that is not followed by whitespace, and between an ASCII letter
    and a comma or period. The mask has one extra entry for the end offset.
    """
    # Non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    is_non_space = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_split_point[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    return is_split_point


class _PickleByValue(NamedTuple):
    """Wrapper that unpickles as `value`, even where this package is not installed."""

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def map_tokens(
    documents: DataFrame,
    encoder: TextEncoder,
    func: Callable[[Iterator[TokenBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` receives each partition's documents as token ids."""
    # Workers keep broadcast values between tasks, so the encoder's cache is reused too.
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(
        _PickleByValue(encoder)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return func(
            TokenBatch(batch["doc_id"], *broadcast_encoder.value.encode(batch["text"]))
            for batch in rebatch(batches, "text", _BATCH_BYTES)
        )

    return select_id_and_text(documents).mapInArrow(process_partition, schema)
