"""Near duplicates: documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

1. Documents with equal sets form one class, and only its smallest doc_id goes on.
2. Classes that share a band of min-hashes meet.  Two sets at the threshold share none of the
   ``BANDS`` bands once in a billion times, and more similar ones more rarely still.  Instead of
   pairs, each band's key names a leader (its smallest member), and classes go to their leaders.
3. Within a leader's group, T-occurrence search over inverted lists finds the links: DivideSkip
   merges the short lists of a set's shingles and probes the long ones by binary search.  Sets
   that are already connected are skipped, so a group returns fewer links than it has members.
   Groups of many shingles are split into parts, and every pair of parts is searched by itself.
4. Connected components of the links give each document's group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.shingles import mix, odd_numbers, shingle_sets
from churnlab.operators.components import connected_components
from churnlab.sources.tables import ensure_checkpoint_dir

BANDS = 56
BAND_ROWS = 4
#: Shingles of a leader's group from which it is split into parts of about this size.
PART_SHINGLES = 150_000
#: How much a binary probe costs against reading an entry of a short list.
PROBE_COST = 0.01

_MULTIPLIERS = odd_numbers(BANDS * BAND_ROWS, 2)[:, None]
_BAND = odd_numbers(BANDS, 3)
_BAND_PLACE = odd_numbers(BAND_ROWS, 4)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band, equal for two sets if their ``BAND_ROWS`` min-hashes are."""
    lowest = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        lowest = np.minimum(lowest, (shingles[i : i + 1024] * _MULTIPLIERS).min(axis=1))
    rows = mix(lowest).reshape(BANDS, BAND_ROWS)
    return mix((rows * _BAND_PLACE).sum(axis=1, dtype=np.uint64) + _BAND)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for s in shingle_sets(batch["text"]):
            class_key = np.array([s.sum(dtype=np.uint64), mix(s ^ np.uint64(7)).sum(dtype=np.uint64)]).view(np.int64)
            rows.append((len(s), *class_key.tolist(), band_keys(s).view(np.int64) if len(s) else None))
        out = pd.DataFrame(rows, columns=["n_shingles", "class_a", "class_b", "bands"])
        yield pd.concat([batch["doc_id"].reset_index(drop=True), out], axis=1)


class _Links:
    """Union-find over the members of one group, and the links that joined them."""

    def __init__(self, n: int):
        self.root, self.found = np.arange(n), []

    def join(self, a: int, b: int) -> None:
        ra, rb = self.root[a], self.root[b]
        if ra != rb:
            self.root[self.root == rb] = ra
            self.found.append((a, b))


def similar_sets(sets: list[np.ndarray], side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets joined by chains of similar pairs; with ``side`` (0 or 1 for
    each set) only pairs of different sides are compared."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * common >= 75 * (sizes.sum() - common) else []
    side = None if side is None else side[order]
    owner = np.repeat(np.arange(len(order)), sizes)
    tokens, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    by_token = np.argsort(token, kind="stable")
    lists, counts = owner[by_token], np.bincount(token, minlength=len(tokens))
    begin = np.concatenate([[0], np.cumsum(counts)])
    own = np.split(token, np.cumsum(sizes)[:-1])
    links = _Links(len(order))
    for x in range(1, len(order)):
        # A similar set of at most this size has at least three quarters of these shingles.
        need = -(-75 * sizes[x] // 100)
        shared = own[x][counts[own[x]] > 1]
        if len(shared) < need:
            continue
        least = np.searchsorted(sizes, need)
        if least >= x:
            continue
        shared = shared[np.argsort(counts[shared], kind="stable")]
        n_long = min(need - 1, int(need / (PROBE_COST * np.log(counts[shared[-1]]) + 1)))
        n_long -= max(0, n_long - len(shared) + 1)
        short, long = shared[: len(shared) - n_long], shared[len(shared) - n_long :]
        merged = np.bincount(np.concatenate([lists[begin[t] : begin[t + 1]] for t in short]), minlength=x)[:x]
        found = np.flatnonzero(merged >= need - n_long)
        found = found[(found >= least) & (links.root[found] != links.root[x])]
        if side is not None:
            found = found[side[found] != side[x]]
        found = found[np.argsort(-merged[found], kind="stable")]
        size = 4
        while len(found):
            # A few at a time: one link spares the rest of its component.
            now, found, size = found[:size], found[size:], size * 4
            common = merged[now]
            for left, t in zip(range(n_long, 0, -1), long):
                members = lists[begin[t] : begin[t + 1]]
                at = np.searchsorted(members, now)
                common = common + (members[np.minimum(at, len(members) - 1)] == now)
                if left % 16 == 1:
                    able = common + left - 1 >= need
                    now, common = now[able], common[able]
                    if not len(now):
                        break
            for y in now[100 * common >= 75 * (sizes[x] + sizes[now] - common)]:
                links.join(x, int(y))
            found = found[links.root[found] != links.root[x]]
    return [(order[a], order[b]) for a, b in links.found]


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each part pair of each leader's group that a document takes part in."""
    columns = ["leader", "part_a", "part_b", "side", "doc_id", "shingles"]
    for batch in batches:
        rows, held = [], 0
        for doc_id, groups, s in zip(batch["doc_id"], batch["groups"], shingle_sets(batch["text"])):
            data = s.tobytes()
            for group in groups:
                parts = group["parts"]
                own = int(mix(np.array([doc_id]).astype(np.uint64))[0] % np.uint64(parts))
                rows += [(group["leader"], min(own, p), max(own, p), int(own > p), doc_id, data) for p in range(parts)]
                held += parts * len(data)
            if held > 32_000_000:
                yield pd.DataFrame(rows, columns=columns)
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)


def _group_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each group; its rows follow one another."""
    rows = (r for batch in batches for r in batch.itertuples(index=False, name=None))
    out = []
    for (_, a, b), members in groupby(rows, key=lambda r: r[:3]):
        side, ids, data = zip(*(r[3:] for r in members))
        if len(ids) > 1:
            sets = [np.frombuffer(d, np.uint64) for d in data]
            out += [(ids[i], ids[j]) for i, j in similar_sets(sets, np.array(side) if a < b else None)]
        if len(out) > 10_000:
            yield pd.DataFrame(out, columns=["a", "b"])
            out = []
    yield pd.DataFrame(out, columns=["a", "b"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to, itself included.  Null and empty
    texts have no shingles and no links.  Rows that repeat a doc_id count as one document, with
    the links of all their texts; a null doc_id has a null component_id and links nothing.  Other
    columns are ignored; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, class_a long, class_b long, bands array<long>"
    known = texts.where("doc_id is not null").mapInPandas(_signatures, schema).checkpoint()
    same = ["n_shingles", "class_a", "class_b"]
    classes = known.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("head"), F.first("bands").alias("bands"))

    keys = classes.select("head", "n_shingles", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("head").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pairs = keys.join(leaders, "key").groupBy("leader", "head").agg(F.max("n_shingles").alias("n_shingles")).checkpoint()
    parts = F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts")
    groups = pairs.join(pairs.groupBy("leader").agg(parts), "leader")
    routes = groups.groupBy(F.col("head").alias("doc_id")).agg(F.collect_list(F.struct("leader", "parts")).alias("groups"))
    members = texts.join(routes, "doc_id").mapInPandas(
        _members, "leader long, part_a int, part_b int, side int, doc_id long, shingles binary"
    )
    group = ["leader", "part_a", "part_b"]
    links = members.repartition(*group).sortWithinPartitions(*group).mapInPandas(_group_links, "a long, b long")

    heads = known.join(classes.select(*same, "head"), same).select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    found = connected_components(links.union(heads.where("a <> b")))
    return (
        known.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .union(
            texts.where("doc_id is null")
            .mapInPandas(_signatures, schema)
            .select("doc_id", "n_shingles", F.lit(None).cast("long"))
        )
    )
