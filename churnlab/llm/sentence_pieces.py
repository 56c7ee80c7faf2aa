"""Encode and decode texts with a SentencePiece BPE model by suffix-array matching.

The new words of a batch are laid end to end and indexed by a suffix array.  Binary search
finds the range of suffixes that begin with each piece of the vocabulary, which gives every
place where a piece could stand: the edges.  They are laid out by position, and each word is
then relaxed: the best-ranked edge that spans two neighbouring symbols joins them, leftmost
first, until none is left.  Words are remembered, so each is relaxed about once a worker process.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No piece has a space after another character, and none has a line feed.
WORD = re.compile(r" +[^ \n]*|\n|[^ \n]+")
BATCH_BYTES = 1_000_000
CACHED_WORDS = 500_000
#: Longer words are relaxed one by one with a heap.
LONG_WORD = 48
NONE = np.iinfo(np.int32).max


class PieceCodec:
    """Same ids as the model's own encoder, for models without text normalisation."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        self.bytes_of: list[bytes] = []
        ranked = []
        self.byte_ids = np.zeros(256, np.int64)
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace("▁", " ").encode())
                ranked.append((-model.get_score(i), i))
        ranked.sort()
        self.id_of_rank = np.array([i for _, i in ranked])
        self.pieces = [self.bytes_of[i] for _, i in ranked]
        self.width = max(map(len, self.pieces))
        self._low = np.array(self.pieces, f"S{self.width}")
        self._high = np.array([p.ljust(self.width, b"\xff") for p in self.pieces], f"S{self.width}")
        self._lengths = np.array([len(p) for p in self.pieces])
        self._known: dict[str, bytes] = {}

    def _edges(self, data: np.ndarray) -> np.ndarray:
        """Rank of the piece at each position (row) of each length (column), or NONE."""
        padded = np.concatenate([data, np.full(self.width, 255, np.uint8)])
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.width)[: len(data)]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{self.width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self._low, "left")
        found = np.searchsorted(suffixes, self._high, "right") - low
        rank = np.repeat(np.arange(len(found)), found)
        at = order[np.arange(len(rank)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)]
        edges = np.full((len(data), self.width + 1), NONE, np.int32)
        edges[at, self._lengths[rank]] = rank
        return edges

    def _span(self, edges: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = end - start
        return np.where(length <= self.width, edges[start, np.minimum(length, self.width)], NONE)

    def _relax(self, edges: np.ndarray, starts: np.ndarray, word: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Starts of the symbols that are left of ``starts`` (rising, with each one's word)."""
        done = []
        while len(starts):
            # A pair of symbols ends where the second next begins, or with the word.
            inside = np.append(word[2:] == word[:-2], [False, False])[: len(word)]
            ends = np.where(inside, np.append(starts[2:], [0, 0])[: len(word)], word_ends[word])
            rank = self._span(edges, starts, ends).astype(np.int64)
            rank[np.append(word[1:] != word[:-1], True)] = NONE
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat((rank << 32) | np.arange(len(rank)), first)
            joined = (best & 0xFFFFFFFF)[best >> 32 != NONE]
            active = np.repeat(best >> 32 != NONE, np.diff(np.append(first, len(starts))))
            done.append(starts[~active])
            active[joined + 1] = False
            starts, word = starts[active], word[active]
        return np.concatenate([*done, starts])

    def _relax_long(self, edges: np.ndarray, starts: list[int], end: int) -> list[int]:
        after = dict(zip(starts, [*starts[1:], end]))
        before = dict(zip(starts[1:], starts))
        heap: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            b = after[a]
            if b < end and after[b] - a <= self.width and (r := int(edges[a, after[b] - a])) != NONE:
                heapq.heappush(heap, (r, a, after[b]))

        for s in starts:
            offer(s)
        while heap:
            _, a, c = heapq.heappop(heap)
            b = after.get(a)
            if b is None or b >= end or after.get(b) != c:
                continue
            after[a] = c
            del after[b]
            if c < end:
                before[c] = a
            offer(a)
            if a in before and before[a] in after:
                offer(before[a])
        return sorted(after)

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` and remember them."""
        raw = [w.encode("utf-8", "replace") for w in words]
        data = np.frombuffer(b"\xff".join(raw) + b"\xff", np.uint8)
        edges = self._edges(data)
        sizes = np.array([len(r) for r in raw])
        begins = np.cumsum(sizes + 1) - sizes - 1
        word_ends = begins + sizes
        starts = np.flatnonzero((data & 0xC0 != 0x80) & (data != 255))
        word = np.searchsorted(begins, starts, "right") - 1
        long = (sizes > LONG_WORD)[word]
        cuts = [self._relax(edges, starts[~long], word[~long], word_ends)]
        for w in np.flatnonzero(sizes > LONG_WORD):
            cuts.append(np.array(self._relax_long(edges, starts[word == w].tolist(), int(word_ends[w]))))
        starts = np.sort(np.concatenate(cuts))
        word = np.searchsorted(begins, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(data)), word_ends[word])
        rank = self._span(edges, starts, ends)
        # A character without a piece becomes its bytes.
        repeat = np.where(rank == NONE, ends - starts, 1)
        at = np.repeat(starts, repeat) + np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        whole = np.repeat(rank, repeat)
        ids = np.where(whole == NONE, self.byte_ids[data[at]], self.id_of_rank[np.minimum(whole, len(self.id_of_rank) - 1)])
        counts = np.bincount(word, repeat, len(words)).astype(int)
        done, ids = 0, ids.astype("<u4").tobytes()
        for w, n in zip(words, (4 * counts).tolist()):
            self._known[w] = ids[done : done + n]
            done += n

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        for begin in range(0, len(texts), 500):
            # The model's sign for a space means a space in texts, too.
            split = [WORD.findall(" " + t.replace("▁", " ")) if t else [] for t in texts[begin : begin + 500]]
            if len(self._known) > CACHED_WORDS:
                self._known = {}
            new, size = [], 0
            for w in {w for words in split for w in words} - self._known.keys():
                new.append(w)
                size += len(w)
                if size > BATCH_BYTES:
                    self._learn(new)
                    new, size = [], 0
            if new:
                self._learn(new)
            for words in split:
                yield b"".join([self._known[w] for w in words])

    def decode(self, ids: bytes) -> str:
        text = b"".join([self.bytes_of[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def codec_of(model_path: str) -> PieceCodec:
    """The codec of this process, which keeps its words from task to task."""
    return PieceCodec(model_path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, token_ids (little-endian unsigned 32-bit) and decoded text of every row of ``docs``.

    Null text counts as empty, which has no ids.  Decoding restores the text, but for the sign
    that the model uses for spaces, which comes back as a space.  Repeated rows give equal
    results.  Other columns are ignored; an empty table gives no rows.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_of(model_path)
        for batch in batches:
            ids = list(codec.encode(batch["text"].tolist()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "token_ids": ids, "decoded": [codec.decode(i) for i in ids]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encode, "doc_id long, token_ids binary, decoded string")
