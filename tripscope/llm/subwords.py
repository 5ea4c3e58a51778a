"""Subword ids of whole texts, encoding each distinct word of a batch once."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tripscope.llm.words import Words

#: Splits a text into the pieces that byte-pair merges stay within.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes of encoded pieces that a worker keeps before it starts over.
CACHED_BYTES = 16 << 20


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def share_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The rank file, about a megabyte, for all executors."""
    with open(path or default_ranks(), "rb") as f:
        return spark.sparkContext.broadcast({"ranks": f.read()})


def subwords(shared: Broadcast) -> Subwords:
    """The vocabulary of a shared rank file; each Python worker builds it once."""
    held = shared.value
    if "subwords" not in held:
        held["subwords"] = Subwords(held["ranks"])
    return held["subwords"]


class Subwords:
    """A byte-pair vocabulary from the lines of its rank file."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.size = len(self.sizes)

    @cached_property
    def encoder(self):
        import tiktoken

        ranks = {base64.b64decode(k): int(v) for k, v in map(bytes.split, self.ranks.splitlines()) if k}
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def sizes(self) -> np.ndarray:
        """Bytes of each id."""
        return np.asarray([len(base64.b64decode(line.split()[0])) for line in self.ranks.splitlines() if line])

    @cached_property
    def opens_word(self) -> np.ndarray:
        """Whether each id begins with a blank."""
        return np.asarray([base64.b64decode(line.split()[0])[:1] == b" " for line in self.ranks.splitlines() if line])

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and how many each has, from one call of the encoder.

        No id may span two pieces: each is white space and then a word.
        """
        ids = np.asarray(self.encoder.encode_ordinary(b"".join(pieces).decode("utf-8", "replace")), np.int32)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        last = np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="left") + 1 if len(ids) else ends
        return ids, np.diff(np.minimum(last, len(ids)), prepend=0)

    @cached_property
    def cache(self) -> dict[str, np.ndarray]:
        """Pieces encoded so far, by sorted hash: where their ids begin in ``ids``, and how many."""
        return {"hash": np.zeros(0, np.uint64), "begin": np.zeros(0, np.int64), "n": np.zeros(0, np.int64), "ids": np.zeros(0, np.int32)}

    def look_up(self, hashes: np.ndarray, piece: Callable[[int], bytes]) -> np.ndarray:
        """The place in ``cache`` of each hashed piece; new ones are encoded, ``piece(i)`` being the ``i``-th."""
        if sum(a.nbytes for a in self.cache.values()) > CACHED_BYTES:
            del self.cache
        known = self.cache
        place = np.searchsorted(known["hash"], hashes)
        new = np.flatnonzero(np.append(known["hash"], np.uint64(0))[place] != hashes)
        if len(new):
            fresh, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            ids, sizes = self.encode_pieces([piece(i) for i in new[first].tolist()])
            at = place[new][first]
            # Each piece moves up by the new ones put in before it.
            moved = np.cumsum(np.bincount(at, minlength=len(known["hash"]) + 1))
            place = place + moved[place]
            place[new] = (at + np.arange(len(at)))[which]
            known["hash"] = np.insert(known["hash"], at, fresh)
            known["begin"] = np.insert(known["begin"], at, len(known["ids"]) + np.cumsum(sizes) - sizes)
            known["n"] = np.insert(known["n"], at, sizes)
            known["ids"] = np.append(known["ids"], ids)
        return place

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each after one blank, and the number of ids per word."""
        raw, starts, ends = words.data.tobytes(), words.starts, words.ends
        place = self.look_up(words.hashes, lambda i: b" " + raw[starts[i]:ends[i]])
        begin, n = self.cache["begin"][place], self.cache["n"][place]
        at = np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)
        return self.cache["ids"][at], n

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text as it stands.

        No piece spans the end of a word and the white space after it, so a text
        is encoded as its words, each with the white space before it. Texts with
        other white space than ASCII's are encoded whole.
        """
        words = Words(data, offsets)
        encode, raw = self.encoder.encode_ordinary, data.tobytes()
        starts = np.concatenate([[0], words.ends[:-1]]) if len(words) else words.starts
        starts = np.maximum(starts, offsets[words.row])
        # A line break keeps a word without white space before it from the piece before, and costs one id.
        bare = starts == words.starts

        def piece(i: int) -> bytes:
            return (b"\n" if bare[i] else b"") + raw[starts[i]:words.ends[i]]

        place = self.look_up(words.letters(starts, words.ends), piece)
        begin, n = self.cache["begin"][place] + bare, self.cache["n"][place] - bare
        sums = np.concatenate([[0], np.cumsum(n)])
        ids = self.cache["ids"][np.arange(sums[-1]) + np.repeat(begin - sums[:-1], n)]
        found = np.split(ids, sums[words.first[1:-1]])
        ends = offsets[:-1].copy()
        full = words.counts > 0
        ends[full] = words.ends[words.first[1:][full] - 1]
        for i in np.flatnonzero(ends < offsets[1:]).tolist():
            found[i] = np.append(found[i], np.asarray(encode(raw[ends[i]:offsets[i + 1]].decode()), np.int32))
        after = np.append(data[1:], np.uint8(0))
        other = ((data >= 0x1C) & (data <= 0x1F)) | ((data == 0xC2) & ((after == 0x85) | (after == 0xA0))) \
            | ((data == 0xE1) & (after == 0x9A)) | ((data == 0xE2) & ((after == 0x80) | (after == 0x81))) \
            | ((data == 0xE3) & (after == 0x80))
        for i in np.unique(np.searchsorted(offsets, np.flatnonzero(other), side="right") - 1).tolist():
            found[i] = np.asarray(encode(raw[offsets[i]:offsets[i + 1]].decode("utf-8", "replace")), np.int32)
        return found
