"""Read and write a corpus as Huffman-encoded token ids.

A corpus is a directory containing `files/*.huff` and a Parquet `manifest`. The manifest is written
last and is the source of truth for which files belong to the corpus. Each file is self-contained
and has the following little-endian layout:

    header       magic bytes, then as uint32: ids per block, alphabet size, document count,
                 count of documents with a null id (stored last) and block count
    lengths      uint8 per token id: the canonical Huffman code lengths
    doc_ids      int64 per document
    n_tokens     int64 per document
    checkpoints  int64 per block: its bit offset in the payload
    payload      the codewords; no block spans two documents
    checksum     CRC-32 of all the above
"""

from __future__ import annotations

import math
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, posexplode

from tapewatch.llm.arrays import lengths_to_offsets, from_binary, rebatch, to_binary
from tapewatch.llm.huffman import CanonicalCode, compute_code_lengths, split_into_blocks
from tapewatch.llm.tokenizer import ID_TYPE, TextEncoder, TokenBatch, map_tokens
from tapewatch.operators.ordered import add_window_columns
from tapewatch.session import parallelism, temporary_settings
from tapewatch.sources.storage import Folder, materialize, scratch_scope, write_table

_MAGIC_BYTES = b"TWHUFF01"
_HEADER_FORMAT = "<8s5I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4

_TOKENS_SCHEMA = "doc_id bigint, ids binary, counts array<bigint>"
_ENCODED_SCHEMA = (
    "part int, doc_id bigint, n_tokens bigint, checkpoints binary, payload binary"
)
_FILES_SCHEMA = "file_name string, n_documents bigint, n_tokens bigint, bytes bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_IDS_PER_TASK = 64 << 20
_IDS_PER_BATCH = 1 << 20
# Small enough that the arrays for one encoding step fit in the CPU cache.
_ENCODE_BATCH_BYTES = 1 << 18


def write_token_files(
    documents: DataFrame,
    target: str,
    encoder: TextEncoder,
    max_bits: int = 18,
    block_ids: int = 256,
    file_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize all documents and write them in ascending `doc_id` order with one Huffman code.

    Every row is written, including duplicates. Null ids sort last, and rows with the same id are
    ordered by their encoded bytes. Empty text is stored as just the end-of-text token. Other
    columns are ignored. Documents are never split, so a file may exceed `file_bytes` by one
    document.

    Args:
        max_bits: Maximum codeword length. The decoding table has up to `2**max_bits` entries.
        block_ids: Number of token ids between checkpoints. Decoding can start at any checkpoint.

    Returns the manifest: one row per file, where `start` is the token count of all earlier files.
    """
    spark = documents.sparkSession
    folder = Folder(spark, f"{target}/files")
    folder.create()
    id_type = np.min_scalar_type(encoder.highest_id)
    with scratch_scope(spark):
        tokens = map_tokens(
            documents, encoder, partial(_to_record_batches, id_type), _TOKENS_SCHEMA
        )
        with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
            tokens = materialize(tokens)
        counts = _count_ids(tokens)
        lengths = compute_code_lengths(counts, max_bits)
        boundaries = _compute_range_boundaries(
            tokens, max(parallelism(spark), math.ceil(counts.sum() / _IDS_PER_TASK))
        )
        # Encode before repartitioning to halve the shuffle size.
        encode = partial(_encode, id_type, lengths, block_ids, boundaries)
        encoded = tokens.drop("counts").mapInArrow(encode, _ENCODED_SCHEMA)
        sorted_docs = encoded.repartitionById(
            len(boundaries) + 1, "part"
        ).sortWithinPartitions(asc_nulls_last("doc_id"), "payload", "n_tokens")
        write = partial(
            _write_part, folder.arrow_location, lengths, block_ids, file_bytes
        )
        files = sorted_docs.mapInArrow(write, _FILES_SCHEMA)
        running_totals = add_window_columns(
            files, [], ["file_name"], sums={"start": col("n_tokens")}
        )
        manifest = running_totals.withColumn("start", col("start") - col("n_tokens"))
        return write_table(manifest, f"{target}/manifest")


def read_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Decode a stored corpus. A corrupt file raises an error.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens`, and `ids` as
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(f"{source}/manifest").select("file_name", "start")
    read = partial(_read_files, Folder(spark, f"{source}/files").arrow_location)
    return files.repartition(parallelism(spark)).mapInArrow(read, _DOCUMENTS_SCHEMA)


def _to_record_batches(
    id_type: np.dtype, batches: Iterator[TokenBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document. Each batch's first row also holds its token frequencies."""
    for batch in batches:
        counts = [np.bincount(batch.ids), *[None] * (len(batch.doc_ids) - 1)]
        yield pa.record_batch(
            {
                "doc_id": batch.doc_ids,
                "ids": to_binary(batch.ids.astype(id_type), batch.bounds),
                "counts": pa.array(counts, pa.list_(pa.int64())),
            }
        )


def _count_ids(tokens: DataFrame) -> np.ndarray:
    """Count occurrences of each token id. The collected result is bounded by vocabulary size."""
    counts = tokens.select(posexplode("counts").alias("id", "n")).filter(col("n") > 0)
    totals = counts.groupBy("id").sum("n").toArrow()
    ids, sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = sums
    return counts


def _compute_range_boundaries(tokens: DataFrame, parts: int) -> np.ndarray:
    """Return sorted `doc_id` boundaries that split the corpus into about `parts` even ranges."""
    quantiles = [part / parts for part in range(1, parts)]
    return np.unique(np.array(tokens.approxQuantile("doc_id", quantiles, 0.1 / parts)))


def _encode(
    id_type: np.dtype,
    lengths: np.ndarray,
    block_ids: int,
    cuts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Huffman-encode each document, with checkpoints relative to the document's first bit."""
    code = CanonicalCode(lengths)
    for batch in rebatch(batches, "ids", _ENCODE_BATCH_BYTES):
        ids, offsets = from_binary(batch["ids"], id_type)
        encoded = code.encode(ids, offsets)
        blocks = split_into_blocks(np.diff(offsets), block_ids)
        checkpoints = encoded.bit_offsets[offsets[blocks.document] + blocks.start]
        checkpoints -= 8 * encoded.bounds[blocks.document]
        doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        yield pa.record_batch(
            {
                "part": np.searchsorted(cuts, doc_ids).astype(np.int32),
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "checkpoints": to_binary(
                    checkpoints.astype("<i8"), lengths_to_offsets(blocks.per_document)
                ),
                "payload": to_binary(encoded.payload, encoded.bounds),
            }
        )


def _checksum(content: bytes) -> bytes:
    return zlib.crc32(content).to_bytes(_CHECKSUM_BYTES, "little")


def _serialize_token_file(
    documents: pa.RecordBatch, lengths: np.ndarray, block_ids: int
) -> bytes:
    doc_ids = documents["doc_id"]
    payload, byte_offsets = from_binary(documents["payload"])
    checkpoints, block_offsets = from_binary(documents["checkpoints"], "<i8")
    checkpoints = checkpoints + np.repeat(8 * byte_offsets[:-1], np.diff(block_offsets))
    sizes = len(lengths), len(doc_ids), doc_ids.null_count, len(checkpoints)
    header = struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, block_ids, *sizes)
    index = np.concatenate(
        [doc_ids.fill_null(0), documents["n_tokens"], checkpoints]
    ).astype("<i8")
    content = b"".join([header, lengths, index, payload])
    return content + _checksum(content)


def _write_part(
    location: str,
    lengths: np.ndarray,
    block_ids: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one range partition. Retries are idempotent, producing the same names and bytes."""
    fs, folder = FileSystem.from_uri(location)
    for file_index, documents in enumerate(rebatch(batches, "payload", file_bytes)):
        name = f"{documents['part'][0].as_py():08d}-{file_index:06d}.huff"
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            size = stream.write(_serialize_token_file(documents, lengths, block_ids))
        fs.move(temp_path, f"{folder}/{name}")
        n_tokens = documents["n_tokens"].sum().as_py()
        entry = {"file_name": name, "n_documents": len(documents), "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist([{**entry, "bytes": size}])


class TokenFile:
    """A parsed token file that supports random-access decoding of any range of documents."""

    def __init__(self, content: bytes):
        body = memoryview(content)[:-_CHECKSUM_BYTES]
        if not (content.startswith(_MAGIC_BYTES) and content.endswith(_checksum(body))):
            raise ValueError("not a token file, or a damaged one")
        _, block_ids, n_ids, n_docs, n_null_ids, n_blocks = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        lengths = np.frombuffer(body, "u1", n_ids, _HEADER_BYTES)
        index = np.frombuffer(
            body, "<i8", 2 * n_docs + n_blocks, _HEADER_BYTES + n_ids
        ).copy()
        doc_ids, self.n_tokens, self._checkpoints = np.split(
            index, [n_docs, 2 * n_docs]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) >= n_docs - n_null_ids)
        self._payload = np.frombuffer(
            body, "u1", offset=_HEADER_BYTES + n_ids + index.nbytes
        )
        self._blocks = split_into_blocks(self.n_tokens, block_ids)
        self._code = CanonicalCode(lengths)

    def ids(self, first: int, end: int) -> np.ndarray:
        """Decode the token ids of the documents at positions `[first, end)` in this file."""
        blocks = slice(*np.searchsorted(self._blocks.document, [first, end]))
        sizes = self._blocks.size[blocks]
        return self._code.decode(self._payload, self._checkpoints[blocks], sizes)


def _read_files(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(location)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{entry['file_name']}") as stream:
            file = TokenFile(stream.read())
        doc_offsets = lengths_to_offsets(file.n_tokens)[:-1]
        batch_starts = np.unique(doc_offsets // _IDS_PER_BATCH, return_index=True)[1]
        for first, end in pairwise([*batch_starts, len(doc_offsets)]):
            n_tokens = file.n_tokens[first:end]
            yield pa.record_batch(
                {
                    "doc_id": file.doc_ids[first:end],
                    "start": entry["start"] + doc_offsets[first:end],
                    "n_tokens": n_tokens,
                    "ids": to_binary(
                        file.ids(first, end).astype(ID_TYPE),
                        lengths_to_offsets(n_tokens),
                    ),
                }
            )
