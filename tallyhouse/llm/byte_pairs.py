"""Byte-level BPE: encoding whole documents by replaying the merges, and decoding ids.

A block of texts is split into words, and the distinct words that weren't met before are laid end to end.
An inverted index lists, for every token that two neighbours would make, the places of such pairs. Merges are
then applied in rank order, each one at all of its places at once, and only the pairs next to a merged one
are looked up again. So frequent words cost one lookup each, and long words no more than their length.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import corpus_table, in_slices

#: A block of texts ends at so many words, or so many distinct ones.
BLOCK_WORDS, BLOCK_DISTINCT = 1 << 22, 1 << 18
#: A very long text is split into words so many characters at a time.
PART_CHARS = 1 << 20
#: Tokens in a batch, from which on no further text is added.
BATCH_TOKENS = 1 << 18


@cache
def word_patterns() -> tuple[re.Pattern, re.Pattern]:
    """The pattern that parts a text into words, for texts up to U+FFFF and for all texts.

    Letters, digits and white space are those of the tokenizer library, whose Unicode version isn't Python's:
    an encoder of single bytes gives back just the characters that its pattern finds.
    """
    import tiktoken
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))

    def members(kind: str) -> str:
        encoding = tiktoken.Encoding("bytes", pat_str=kind, special_tokens={},
                                     mergeable_ranks={bytes([i]): i for i in range(256)})
        return bytes(encoding.encode_ordinary(every)).decode()

    found = [members(kind) for kind in (r"\p{L}", r"\p{N}", r"\s")]

    def pattern(highest: int) -> re.Pattern:
        letter, digit, space = (_ranges(c for c in map(ord, chars) if c <= highest) for chars in found)
        return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
                          f"|[{space}]+(?![^{space}])|[{space}]+")

    return pattern(0xFFFF), pattern(0x10FFFF)


def _ranges(codes: Iterable[int]) -> str:
    """The inside of a character class that holds the ascending ``codes``."""
    ends: list[list[int]] = []
    for code in codes:
        if ends and ends[-1][1] == code - 1:
            ends[-1][1] = code
        else:
            ends.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ends)


_ABOVE_FFFF = re.compile("[\U00010000-\U0010ffff]")
_WORD_END = re.compile(r"[^\s\x1c-\x1f](?=[ \n])")


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters. Words never reach from a mark or letter into the
    white space after it, so cuts there leave the words as they are."""
    start = 0
    while len(text) - start > size:
        end = _WORD_END.search(text, start + size)
        if not end:
            break
        yield text[start:end.end()]
        start = end.end()
    yield text[start:] if start else text


class BytePairs:
    """A vocabulary of ranked byte strings, as in a ``.tiktoken`` file.

    Its tokens must come from merges, so that each one's own bytes merge into it. Then no merge makes one of
    lower rank possible, and applying each rank once, everywhere, gives what merging word by word would.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        self.lengths[list(self.tokens)] = list(map(len, self.tokens.values()))
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        # Every pair of tokens that makes another, as one number, in order.
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.made = np.array([*pairs, (1 << 62, -1)], np.int64).T.copy()

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and where each word's begin (with the end of the last).

        A word with a rank of its own is that one id; the others are what is left after all merges.
        """
        whole = np.array([self.ranks.get(word, -1) for word in words], np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        size = int(starts[-1])
        first = np.zeros(size + 1, bool)
        first[starts] = True
        after = np.arange(1, size + 2)  # where the piece after the one that begins here begins; 0 inside a piece
        before = np.arange(-1, size)
        token = np.append(self.bytes[np.frombuffer(b"".join(words), np.uint8)], 0)
        known = np.flatnonzero(whole >= 0)
        for place in (after, token):  # words with a rank are one piece from the start
            place[:-1][np.repeat(whole >= 0, sizes)] = 0
        after[starts[known]], token[starts[known]] = starts[known + 1], whole[known]
        self._replay(first, after, before, token)
        live = np.flatnonzero(after[:-1])
        return token[live], np.searchsorted(live, starts)

    def _replay(self, first: np.ndarray, after: np.ndarray, before: np.ndarray, token: np.ndarray) -> None:
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(left: np.ndarray, right: np.ndarray) -> None:
            """Index the pairs of pieces that begin at ``left`` and ``right`` by the token they make."""
            pair = token[left] << 32 | token[right]
            at = np.searchsorted(self.pairs, pair)
            hit = np.flatnonzero(self.pairs[at] == pair)
            if not len(hit):
                return
            made = self.made[at[hit]]
            order = np.argsort(made, kind="stable")
            made, left = made[order], left[hit[order]]
            ends = [*(np.flatnonzero(made[1:] != made[:-1]) + 1).tolist(), len(made)]
            begin = 0
            for end, rank in zip(ends, made[[end - 1 for end in ends]].tolist(), strict=True):
                if rank not in places:
                    places[rank] = []
                    heappush(queue, rank)
                places[rank].append(left[begin:end])
                begin = end

        left = np.flatnonzero(~first[1:] & (after[:-1] != 0) & (after[1:] != 0))
        note(left, left + 1)
        while queue:
            rank = heappop(queue)
            found = places.pop(rank)
            place = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            middle = after[place]
            # Where one of the two was merged with another neighbour, the pair is gone.
            valid = ~first[middle] & (after[middle] - place == self.lengths[rank])
            place, middle = place[valid], middle[valid]
            if not len(place):
                continue
            chained = np.concatenate([[False], middle[:-1] == place[1:]])
            if chained.any():  # in a run of equal pieces, every other pair is merged, from the left
                number = np.arange(len(place))
                odd = (number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 1
                place, middle = place[~odd], middle[~odd]
            stop = after[middle]
            after[place], after[middle], token[place], before[stop] = stop, 0, rank, place
            inner, later = ~first[stop], place[~first[place]]
            note(np.concatenate([place[inner], before[later]]), np.concatenate([stop[inner], later]))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of ``ids``; U+FFFD for one that the vocabulary lacks."""
        try:
            return b"".join(map(self.tokens.__getitem__, ids))
        except KeyError:
            return b"".join(self.tokens.get(i, "\N{REPLACEMENT CHARACTER}".encode()) for i in ids)


@cache
def byte_pairs(ranks_file: str) -> BytePairs:
    """The vocabulary of a file, read once by every worker."""
    with open(ranks_file, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class Block:
    """Texts whose distinct words are merged together. Of a text, only its words' numbers are held."""

    def __init__(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.texts: list[np.ndarray] = []
        self.n_words = 0

    def add(self, text: str) -> None:
        narrow, wide = word_patterns()
        parts = [np.fromiter(map(self.number.__getitem__, (wide if _ABOVE_FFFF.search(part) else narrow).findall(part)),
                             np.int32) for part in text_parts(text)]
        self.texts.append(np.concatenate(parts))
        self.n_words += len(self.texts[-1])

    def full(self) -> bool:
        return self.n_words >= BLOCK_WORDS or len(self.number) >= BLOCK_DISTINCT

    def encode(self, vocabulary: BytePairs) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        ids, starts = vocabulary.merge([word.encode() for word in self.number])
        ids, sizes = ids.astype(np.int32), np.diff(starts)
        for words in self.texts:
            size = sizes[words]
            ends = np.cumsum(size)
            yield ids[np.repeat(starts[words] - ends + size, size) + np.arange(size.sum())]


def encoded_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``tokens``, the ids of the whole text, for every row of ``docs`` (``doc_id``, ``text``).

    NULL and empty texts have no tokens. Names of special tokens are ordinary text. Rows that repeat a doc_id, or
    have none, are encoded like any others. Every executor reads ``ranks_file`` at the same path. Nothing is
    shuffled, and a task holds one block of texts at a time, as numbers of its distinct words.
    """
    def encoded(doc_ids: list, block: Block, vocabulary: BytePairs) -> Iterator[pa.RecordBatch]:
        held, begin = [], 0
        for row, ids in enumerate(block.encode(vocabulary), 1):
            held.append(ids)
            if row == len(doc_ids) or sum(map(len, held[-256:])) > BATCH_TOKENS or len(held) == 256:
                ends = pa.array(np.cumsum([0, *map(len, held)]), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids[begin:row], pa.int64()), pa.ListArray.from_arrays(
                    ends, pa.array(np.concatenate(held)))], names=["doc_id", "tokens"])
                held, begin = [], row

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, block, doc_ids = byte_pairs(ranks_file), Block(), []
        for batch in in_slices(it):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                doc_ids.append(doc_id)
                block.add(text or "")
                if block.full():
                    yield from encoded(doc_ids, block, vocabulary)
                    block, doc_ids = Block(), []
        yield from encoded(doc_ids, block, vocabulary)

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, tokens array<int>")


def decoded_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows of ``encoded`` (``doc_id``, ``tokens``) with ``bytes``, the UTF-8 text that the ids stand for. NULL gives empty bytes."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(ranks_file)
        for batch in in_slices(it):
            texts = [vocabulary.decode(ids.values.tolist() if ids.is_valid else ()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=["doc_id", "tokens", "bytes"])

    return encoded.select("doc_id", "tokens").mapInArrow(batches, "doc_id long, tokens array<int>, bytes binary")


def document_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode all documents: token counts and digests of the ids and of the decoded text.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    ranks_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encoded_documents(corpus_table(spark, folder, "documents"), ranks_file)
    return decoded_documents(encoded, ranks_file).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
