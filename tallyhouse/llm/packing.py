"""Packing token sequences: harmonic classes of pieces, filled by each task on its own.

Class ``i`` of harmonic packing holds the lengths from ``capacity / (i + 1)`` to ``capacity / i``, and
``i`` of them fill a sequence. Documents may be cut, so pieces are cut to the upper end of a class,
for the classes 1, 2, 4 and so on up to the capacity: then a fixed number of pieces fills a
sequence to the last token.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import corpus_table, in_slices

CAPACITY = 1024
END_OF_DOCUMENT = 0
#: Characters from which on a text may hold more white space in a row than the fast encoder can take.
LONG_TEXT = 500_000
#: How the vocabulary's tokenizer parts a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Piece = tuple[int, int, int, np.ndarray]  # document, its tokens in all, start of the piece, ids


@cache
def byte_pair_encoder(ranks_file: str):
    """A function from a text to its token ids, as the vocabulary's tokenizer gives them. A worker makes it once.

    The tokenizer is the ``.json`` file beside ``ranks_file``. The ranks are several times faster and give
    the same ids, but for names of special tokens; their word pattern also overflows the stack in very
    long runs of white space. Texts with such names and very long texts are left to the tokenizer.
    """
    import tiktoken
    tokenizer_file = os.path.splitext(ranks_file)[0] + ".json"
    with open(tokenizer_file, encoding="utf-8") as file:
        special = [token["content"] for token in json.load(file)["added_tokens"]]
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte-pairs", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cache
    def tokenizer():
        from tokenizers import Tokenizer
        return Tokenizer.from_file(tokenizer_file)

    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_TEXT or any(name in text for name in special):
            return np.array(tokenizer().encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(encoding.encode_ordinary(text), np.uint32)

    return encode


def cut(n_tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths of a document: whole sequences, then powers of two from the largest."""
    rest = n_tokens % capacity
    return [capacity] * (n_tokens // capacity) + [
        1 << bit for bit in reversed(range(capacity.bit_length())) if rest >> bit & 1]


class HarmonicPacker:
    """Fills one task's sequences. It holds fewer tokens than one sequence for each class."""

    def __init__(self, capacity: int = CAPACITY) -> None:
        self.capacity, self.waiting = capacity, defaultdict(list)

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Cut a document up; yields every sequence that this fills."""
        start = 0
        for length in cut(len(ids), self.capacity):
            same = self.waiting[length]
            same.append((doc_id, len(ids), start, ids[start:start + length].copy()))
            start += length
            if len(same) * length == self.capacity:
                yield self.waiting.pop(length)

    def finish(self) -> Iterator[list[Piece]]:
        """The last sequences: what waits is put together from the largest pieces down, which fills
        whole sequences and leaves one rest; that is parted at powers of two, which need no padding."""
        rest = [piece for length in sorted(self.waiting, reverse=True) for piece in self.waiting[length]]
        sizes = cut(sum(len(piece[3]) for piece in rest), self.capacity)
        for size in sizes:
            sequence = []
            while size:
                sequence.append(rest.pop(0))
                size -= len(sequence[-1][3])
            yield sequence


def packed_sequences(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack the tokens into sequences.

    Returns a row per piece of a document: ``doc_id``, ``doc_tokens`` (with the end mark),
    ``start`` (the document's tokens before the piece), ``length``, ``sequence_id``, ``offset`` (in the
    sequence) and ``tokens`` (little-endian unsigned 32-bit ids). Sequences hold ``capacity`` tokens, a
    power of two, but for ten shorter ones per task at most, whose lengths are smaller powers of
    two; none is padded. A NULL or empty text is its end mark alone. Rows that repeat a doc_id, or
    have none, are packed like any others.

    Tasks don't exchange anything: there is no shuffle, and large sources or long documents only
    make more sequences. Sequence ids carry the task's number in their upper bits.
    """
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = byte_pair_encoder(ranks_file), HarmonicPacker(capacity)
        sequence_id = TaskContext.get().partitionId() << 33
        rows, held = [], 0
        for filled in _filled(it, encode, packer):
            offset = 0
            for doc_id, n, start, ids in filled:
                rows.append((doc_id, n, start, len(ids), sequence_id, offset, ids.astype("<u4").tobytes()))
                offset += len(ids)
            sequence_id, held = sequence_id + 1, held + offset
            if held > 1 << 18:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(batches, ", ".join(f"{n} {t}" for n, t in _COLUMNS))


_COLUMNS = [("doc_id", "long"), ("doc_tokens", "long"), ("start", "long"), ("length", "long"),
            ("sequence_id", "long"), ("offset", "long"), ("tokens", "binary")]


def _filled(it: Iterator[pa.RecordBatch], encode, packer: HarmonicPacker) -> Iterator[list[Piece]]:
    end = np.array([END_OF_DOCUMENT], np.uint32)
    for batch in in_slices(it):
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            yield from packer.add(doc_id.as_py(), np.concatenate([encode(text.as_py() or ""), end]))
    yield from packer.finish()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.binary() if kind == "binary" else pa.int64())
         for column, (_, kind) in zip(zip(*rows, strict=True), _COLUMNS, strict=True)],
        names=[name for name, _ in _COLUMNS])


def packed_document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every token of every document lies, with a checksum of each piece's ids.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    ranks_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed_sequences(corpus_table(spark, folder, "documents"), ranks_file).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
