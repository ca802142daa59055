"""Compressed token files that store token ids in range-coded blocks, ordered by document id.

A file is a sequence of blocks, each of which holds whole documents and can be decoded
independently. All numbers are little-endian.

    header  magic "TKB1", then as uint32: vocabulary size, document count, body size in bytes,
            CRC-32 of the body, CRC-32 of the decoded ids, and CRC-32 of the preceding header bytes
    body    for each document its id (int64), a null flag for the id (1 byte) and its token count
            (uint32); then the token ids as encoded by ``range_coder``
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bonusbook.llm.common import files
from bonusbook.llm.common.arrays import lengths_to_offsets
from bonusbook.llm.common.tasks import Batches, Columns, map_partitions, text_chunks
from bonusbook.llm.common.tokenizer import SharedTokenizer
from bonusbook.llm.formats import range_coder
from bonusbook.sources import filesystem

_MAGIC = b"TKB1"
_HEADER = struct.Struct("<4s5I")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])


class CorruptBlockError(ValueError):
    """Raised when a token file fails an integrity check."""


class Block(NamedTuple):
    """Metadata and concatenated token ids for a group of documents."""

    documents: np.ndarray
    ids: np.ndarray

    def to_bytes(self, vocab_size: int) -> bytes:
        """Serialise the block to its on-disk format."""
        body = self.documents.tobytes() + range_coder.encode(self.ids, vocab_size)
        checksums = zlib.crc32(body), zlib.crc32(self.ids)
        header = _HEADER.pack(
            _MAGIC, vocab_size, len(self.documents), len(body), *checksums
        )
        return header + _CHECKSUM.pack(zlib.crc32(header)) + body


def read_blocks(stream: BinaryIO) -> Iterator[Block]:
    """Decode a file block by block. Raises ``CorruptBlockError`` on the first checksum mismatch."""
    while header := stream.read(_HEADER.size):
        if stream.read(_CHECKSUM.size) != _CHECKSUM.pack(zlib.crc32(header)):
            raise CorruptBlockError("A block's header is damaged.")
        magic, vocab_size, n_documents, body_size, body_crc, ids_crc = _HEADER.unpack(
            header
        )
        body = stream.read(body_size)
        if magic != _MAGIC or zlib.crc32(body) != body_crc:
            raise CorruptBlockError("A block's body is damaged.")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
        n_tokens = int(documents["n_tokens"].sum())
        ids = range_coder.decode(body[documents.nbytes :], n_tokens, vocab_size)
        if zlib.crc32(ids) != ids_crc:
            raise CorruptBlockError(
                "A block does not decode to the ids that were written."
            )
        yield Block(documents, ids)


def ids_to_bytes(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` by ``lengths`` into binary values of little-endian unsigned 32-bit integers."""
    offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _tokenise_batches(
    batches: Batches, tokenizer: SharedTokenizer, end_id: int
) -> Iterator[Block]:
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            doc_ids = batch["doc_id"][rows]
            documents = np.zeros(len(texts), _DOCUMENT_DTYPE)
            ids, documents["n_tokens"] = tokenizer.encode(texts, end_id)
            documents["doc_id"], documents["is_null"] = (
                doc_ids.fill_null(0),
                doc_ids.is_null(),
            )
            yield Block(documents, ids)


def _coalesce_blocks(blocks: Iterator[Block], block_tokens: int) -> Iterator[Block]:
    buffer, n_tokens = [], 0
    for block in blocks:
        buffer.append(block)
        n_tokens += len(block.ids)
        if n_tokens >= block_tokens:
            yield Block(*map(np.concatenate, zip(*buffer)))
            buffer, n_tokens = [], 0
    if buffer:
        yield Block(*map(np.concatenate, zip(*buffer)))


def _write_file(
    batches: Batches,
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    block_tokens: int,
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = files.task_file_name(".tokens")
    n_tokens = 0
    blocks = _tokenise_batches(chain([first_batch], batches), tokenizer, end_id)
    with files.published(folder, file_name) as stream:
        for block in _coalesce_blocks(blocks, block_tokens):
            stream.write(block.to_bytes(max(tokenizer.vocabulary, end_id + 1)))
            n_tokens += len(block.ids)
        n_bytes = stream.tell()
    yield {"file": [file_name], "n_tokens": [n_tokens], "n_bytes": [n_bytes]}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    block_tokens: int = 2**22,
) -> DataFrame:
    """Tokenise documents into a new ``folder``. Returns token and byte counts per ``file``.

    Each task writes one ``doc_id`` range, nulls first, and flushes a block at the first chunk
    boundary once it reaches ``block_tokens``. Every document ends with ``end_id``, the only token
    for null or empty text. Duplicate rows are kept, and rows with the same id are ordered by text
    hash. Other columns are ignored. Empty input produces a complete folder with no token files.
    """
    if max(tokenizer.vocabulary, end_id + 1) > range_coder.MAX_VOCABULARY or end_id < 0:
        raise ValueError(
            f"Token ids must lie between 0 and {range_coder.MAX_VOCABULARY - 1}."
        )
    folder = files.create_empty_folder(docs.sparkSession, folder)
    # Salt with the source partition id so that heavily duplicated rows can span range partitions.
    tiebreakers = {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    keyed_docs = docs.select(F.col("doc_id").cast("long"), "text").withColumns(
        tiebreakers
    )
    write_partition = partial(
        _write_file,
        folder=folder,
        tokenizer=tokenizer,
        end_id=end_id,
        block_tokens=block_tokens,
    )
    file_stats = map_partitions(
        keyed_docs.orderBy("doc_id", *tiebreakers),
        write_partition,
        "file string, n_tokens long, n_bytes long",
    )
    return files.write_manifest(file_stats, folder)


def _read_files(batches: Batches, folder: str) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        position = entry["end"] - entry["n_tokens"]
        with files.open_input_file(f"{folder}/{entry['file']}") as stream:
            for documents, ids in read_blocks(stream):
                lengths = documents["n_tokens"].astype(np.int64)
                yield {
                    "doc_id": np.ma.array(
                        documents["doc_id"], mask=documents["is_null"]
                    ).copy(),
                    "start": position + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": ids_to_bytes(ids, lengths),
                }
                position += len(ids)
        if position != entry["end"]:
            raise CorruptBlockError(
                f"{entry['file']} does not hold the tokens that its manifest lists."
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt file fails the read.
    """
    end_offset = F.sum("n_tokens").over(Window.orderBy("file"))
    manifest = files.read_manifest(spark, folder).withColumn("end", end_offset)
    return map_partitions(
        files.repartition_by_file(manifest),
        partial(_read_files, folder=filesystem.qualify_path(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )
