"""Pack documents into fixed-length training sequences, in order, cutting at good places.

Documents are tokenised and laid end to end.  Dynamic programming then chooses where each
sequence ends: it minimises padding plus a penalty for the kind of cut (none at a document's
end, small after a sentence, larger inside one).  The best predecessor of every cut lies in a
window of ``SEQUENCE_TOKENS`` tokens, so a monotone queue finds it in constant time.

Each Spark partition packs its own documents as they stream by: nothing is shuffled, and
memory holds one batch of documents and at most ``BLOCK_TOKENS`` tokens beside the longest
document.  Sequence ids carry the partition number, so a rerun partition gives the same rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 4096
#: The token that ends each document.
END_ID = 2
#: Tokens gathered before cuts are chosen.
BLOCK_TOKENS = 500_000
SENTENCE_PENALTY = 8
INNER_PENALTY = 24
#: Sentences may also be cut at every so many tokens.
INNER_STEP = 32

PIECES = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
)


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence may end (token counts from the block's start) and what each cut costs."""
    sentence = np.flatnonzero(np.isin(ids, sentence_ends)) + 1
    inner = np.arange(INNER_STEP, len(ids) + 1, INNER_STEP)
    places = np.concatenate([doc_ends, sentence, inner])
    costs = np.repeat([0, SENTENCE_PENALTY, INNER_PENALTY], [len(doc_ends), len(sentence), len(inner)])
    order = np.lexsort((costs, places))
    places, costs = places[order], costs[order]
    first = np.ones(len(places), bool)
    first[1:] = places[1:] != places[:-1]
    return places[first], costs[first]


def best_cuts(places: np.ndarray, costs: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[int]:
    """Cuts from 0 up to a last one within ``size`` of the final place, at the least total cost.

    A sequence from i to j costs ``size - (p[j] - p[i]) + cost[j]``; summed up, the lengths
    cancel, so the total to j is ``size + cost[j] + min(total[i])`` over the i in reach.
    """
    at, cost = [0, *places.tolist()], [0, *costs.tolist()]
    total, before = [0] * len(at), [0] * len(at)
    queue: deque[int] = deque([0])
    for j in range(1, len(at)):
        reach = at[j] - size
        while at[queue[0]] < reach:
            queue.popleft()
        before[j] = i = queue[0]
        total[j] = value = size + cost[j] + total[i]
        # Of equal totals the later place stays: it leaves less for the sequences that follow.
        while queue and total[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    while at[queue[0]] < at[-1] - size:
        queue.popleft()
    j, cuts = queue[0], []
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def tail_cuts(tokens: int, size: int = SEQUENCE_TOKENS) -> list[int]:
    """Cut what is left at the end.  A power of two needs no padding, so lengths are such
    powers unless padding the rest to ``size`` costs under a hundredth of it."""
    cuts, done = [], 0
    while done < tokens:
        left = tokens - done
        done += left if size - left <= size // 100 else 1 << (left.bit_length() - 1)
        cuts.append(done)
    return cuts


class _Packer:
    """Turns a stream of tokenised documents into rows of pieces."""

    def __init__(self, first_sequence: int, sentence_ends: np.ndarray):
        self.sequence, self.sentence_ends = first_sequence, sentence_ends
        self.docs: list[tuple] = []  # (doc_id, tokens before this part, ids of this part, all its tokens)
        self.held = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, ids, len(ids)))
        self.held += len(ids)

    def flush(self, last: bool) -> list[tuple]:
        if not self.docs:
            return []
        ends = np.cumsum([len(d[2]) for d in self.docs])
        places, costs = cut_places(np.concatenate([d[2] for d in self.docs]), ends, self.sentence_ends)
        cuts = best_cuts(places, costs)
        if last:
            done = cuts[-1] if cuts else 0
            cuts += [done + c for c in tail_cuts(self.held - done)]
        rows, docs, k, begin = [], self.docs, 0, 0
        doc_id, before, ids, total = docs[0]
        for cut in cuts:
            offset = 0
            while begin < cut:
                n = min(len(ids), cut - begin)
                rows.append((doc_id, before, n, ids[:n].tobytes(), total, self.sequence, offset))
                begin, offset, before, ids = begin + n, offset + n, before + n, ids[n:]
                if not len(ids):
                    k += 1
                    if k < len(docs):
                        doc_id, before, ids, total = docs[k]
            self.sequence += 1
        self.docs = [(doc_id, before, ids, total), *docs[k + 1 :]] if k < len(docs) else []
        self.held -= begin
        return rows


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their place in sequences of 4096 tokens.

    Returns doc_id, start (tokens of the document before the piece), length, token_ids
    (little-endian unsigned 32-bit), doc_tokens (with the end token), sequence_id and offset
    (tokens of the sequence before the piece).  Null or empty text is a document of one end
    token.  Rows with a null or repeated doc_id are packed like any other.  Other columns are
    ignored; an empty table gives no rows.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from churnlab.llm.word_tokenizer import WordTokenizer

        tokenizer = WordTokenizer(tokenizer_path)
        stops = [np.frombuffer(tokenizer.encode(x), "<u4")[-1] for x in (".", "!", "?")]
        packer = _Packer(TaskContext.get().partitionId() << 32, np.array(stops))
        end = np.array([END_ID], "<u4").tobytes()

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("object"), batch["text"]):
                packer.add(None if pd.isna(doc_id) else int(doc_id), np.frombuffer(tokenizer.encode(text) + end, "<u4"))
                if packer.held >= BLOCK_TOKENS:
                    yield frame(packer.flush(last=False))
        yield frame(packer.flush(last=True))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(pack, PIECES)
