"""Byte-level BPE encoding and decoding of texts with a public vocabulary file.

A text is cut into pieces at the spaces between words, and a piece is encoded
once and remembered.  A new piece is split into words by the vocabulary's split
pattern; each word is held as one contiguous array of part boundaries with the
merge rank of every adjacent pair, and the lowest rank is merged until none is
left.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SPACE_RUN = re.compile(r" (?:\s|\Z)")
NO_RANK = 1 << 60
# Longer words, in bytes, are merged with a heap instead of by scanning.
SHORT_WORD = 200
REMEMBERED = 400_000


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    ascending order, are written as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


class Remembered(dict):
    """Results of ``make`` by piece of text, keeping the latest ones asked for.

    Two generations bound the memory: when the young one is full it becomes the
    old one, from which pieces still in use move back.
    """

    def __init__(self, make: Callable[[str], bytes], size: int = REMEMBERED):
        super().__init__()
        self.make, self.size, self.old = make, size, {}

    def __missing__(self, piece: str) -> bytes:
        value = self.old.get(piece)
        if value is None:
            value = self.make(piece)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[piece] = value
        return value


def encode_by_piece(text: str, encode_piece: Callable[[str], bytes], encode_spaced: Callable[[str], bytes]) -> bytes:
    """Join the ids of a text's pieces, cut so that no word of the split pattern crosses a cut.

    ``encode_spaced`` gets a piece without the space before it.  A text where a
    space is followed by more white space, whose words depend on what comes
    next, is cut by the pattern itself.
    """
    if SPACE_RUN.search(text):
        return b"".join(map(encode_piece, SPLIT.findall(text)))
    pieces = text.split(" ")
    return encode_piece(pieces[0]) + b"".join(map(encode_spaced, pieces[1:]))


class BytePairCodec:
    """Encodes texts to ids and back with the vocabulary and merges of a tokenizer file's JSON."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)
        to_byte = byte_characters()
        vocabulary = model["model"]["vocab"]
        self.tokens = [b""] * (1 + max(vocabulary.values()))
        for token, at in vocabulary.items():
            self.tokens[at] = bytes(map(to_byte.__getitem__, token))
        self.byte_ids = [0] * 256
        for character, byte in to_byte.items():
            self.byte_ids[byte] = vocabulary[character]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        )
        for content, at in self.special.items():
            self.tokens += [b""] * (at + 1 - len(self.tokens))
            self.tokens[at] = content.encode()
        self.pieces = Remembered(self.encode_piece)
        self.spaced_pieces = Remembered(lambda piece: self.encode_piece(" " + piece))

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: merge its adjacent parts, lowest rank first.

        ``parts`` has the id between each two boundaries and ``ranks`` the rank
        of each adjacent pair; a merge deletes one boundary and renews the ranks
        on both sides of it.
        """
        if len(word) > SHORT_WORD:
            return self.merge_long(word)
        rank_of = self.ranks.get
        parts = [self.byte_ids[byte] for byte in word]
        ranks = [rank_of(left << 32 | right, NO_RANK) for left, right in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NO_RANK:
            at = ranks.index(lowest)
            parts[at] = part = self.merged[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] << 32 | part, NO_RANK)
            if at < len(ranks):
                ranks[at] = rank_of(part << 32 | parts[at + 1], NO_RANK)
        return parts

    def merge_long(self, word: bytes) -> list[int]:
        """As :meth:`merge`, in n log n steps: a heap of pairs over linked parts."""
        parts = [self.byte_ids[byte] for byte in word]
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        pairs: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts):
                pair = parts[at] << 32 | parts[after[at]]
                if pair in self.ranks:
                    heappush(pairs, (self.ranks[pair], at, pair))

        for at in range(len(parts) - 1):
            offer(at)
        while pairs:
            rank, at, pair = heappop(pairs)
            following = after[at]
            if parts[at] is None or following >= len(parts) or parts[at] << 32 | parts[following] != pair:
                continue
            parts[at], parts[following] = self.merged[rank], None
            after[at] = after[following]
            if after[at] < len(parts):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [part for part in parts if part is not None]

    def encode_piece(self, piece: str) -> bytes:
        """The ids of a piece as little-endian unsigned 32-bit integers."""
        ids = [at for word in SPLIT.findall(piece) for at in self.merge(word.encode())]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers.

        Strings of the added tokens in the text become those tokens.
        """
        if not any(content in text for content in self.special):
            return self.encode_plain(text)
        return b"".join(
            pack("<I", self.special[part]) if part in self.special else self.encode_plain(part)
            for part in self.special_split.split(text)
        )

    def encode_plain(self, text: str) -> bytes:
        """Encode a text that holds no added token."""
        return encode_by_piece(text, self.pieces.__getitem__, self.spaced_pieces.__getitem__)

    def decode(self, ids: bytes) -> str:
        """The text of ids as given by :meth:`encode`; bytes that are no UTF-8 become U+FFFD."""
        tokens = map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec_for(tokenizer_json: str) -> BytePairCodec:
    """One codec per vocabulary and Python worker."""
    return BytePairCodec(tokenizer_json)


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode each whole text and decode the ids again.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    Returns ``doc_id``, ``token_ids`` (little-endian unsigned 32-bit integers),
    ``n_tokens`` and ``decoded``, one row per row of ``docs``.  A null text
    counts as empty and has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [codec.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "token_ids": pa.array(ids, pa.binary()),
                        "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "decoded": pa.array([codec.decode(x) for x in ids], pa.string()),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, token_ids binary, n_tokens long, decoded string"
    )
