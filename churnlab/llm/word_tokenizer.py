"""Fast, exact encoding with a word-end BPE tokenizer file of the ``tokenizers`` library.

Text is cut at spaces and line feeds, and each chunk's ids are remembered, so a word is
encoded once however often it occurs.  Chunks of plain Latin letters, digits and ASCII
punctuation go through a byte-pair encoder built from the same merge table; every other
chunk goes through the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import os

import regex

#: Chunks that the merge table can encode without the library's normaliser.
PLAIN_CHUNK = regex.compile(r"[!-~À-ÿ]{1,200}")
CACHED_CHUNKS = 400_000
WORD_END = b"\xff"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_of_char() -> dict[str, int]:
    """Inverse of byte-level BPE's printable stand-ins: unprintable bytes are shifted past 255."""
    table, shifted = {}, 0
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte <= 255:
            table[chr(byte)] = byte
        else:
            table[chr(256 + shifted)] = byte
            shifted += 1
    return table


class WordTokenizer:
    """``encode(text)`` gives the text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer.from_file(path)
        self._library.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, byte_of = spec["model"]["vocab"], _byte_of_char()

        def raw(token: str) -> bytes:
            body = token.removesuffix("</w>")
            return bytes(byte_of[c] for c in body) + (WORD_END if body != token else b"")

        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        ranks = {bytes([b]): b for b in range(256)}
        # A word's last byte and its end mark are one symbol, so they join before any merge.
        for b in range(255):
            ranks[bytes([b]) + WORD_END] = 256 + b
        for left, right in merges:
            ranks.setdefault(raw(left + right), len(ranks))
        self._id_of_rank = {
            ranks[r]: i.to_bytes(4, "little") for t, i in vocab.items() if not t.startswith("<|") and (r := raw(t)) in ranks
        }
        self._merge = tiktoken.Encoding(
            "words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )._core_bpe.encode_single_piece
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pieces = regex.compile(pattern).findall
        self._cache: dict[str, bytes] = {"": b""}
        self._piece_cache: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        ids = self._piece_cache.get(piece)
        if ids is None:
            of = self._id_of_rank
            ids = b"".join([of[r] for r in self._merge(piece.encode() + WORD_END)])
            if len(self._piece_cache) > CACHED_CHUNKS:
                self._piece_cache = {}
            self._piece_cache[piece] = ids
        return ids

    def _encode_chunk(self, chunk: str) -> bytes:
        if len(chunk) <= 200 and chunk.isascii() and chunk.isprintable() or PLAIN_CHUNK.fullmatch(chunk):
            text = chunk.lower()
            if text.isalpha():
                return self._encode_piece(text)
            if text[:-1].isalpha() and text[-1] in ".,":
                return self._encode_piece(text[:-1]) + self._encode_piece(text[-1])
            return b"".join([self._encode_piece(p) for p in self._pieces(text)])
        ids = self._library.encode(chunk, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode(self, text: str) -> bytes:
        chunks, cache = text.replace("\n", " ").split(" "), self._cache
        try:
            return b"".join([cache[c] for c in chunks])
        except KeyError:
            if len(cache) > CACHED_CHUNKS:
                cache = self._cache = {"": b""}
            out = []
            for c in chunks:
                ids = cache.get(c)
                if ids is None:
                    ids = self._encode_chunk(c)
                    if len(c) <= 64:
                        cache[c] = ids
                out.append(ids)
            return b"".join(out)
