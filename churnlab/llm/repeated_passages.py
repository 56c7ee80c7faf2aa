"""Remove every passage of 200 bytes or more that occurs anywhere else in the corpus.

1. Of identical texts one goes on; the others' fate is known.
2. Each 200-byte string is filed under its anchor, the 64 bytes of least hash within it.  Equal
   strings have equal anchors, so only anchors that occur twice or more need a closer look, and
   the few hundred bytes around them go to the anchor's group.
3. A group's texts are indexed by their sorted suffixes from the anchor on.  Intervals of suffixes
   that follow equal bytes are extended backwards by one byte at a time, all together and by rising
   length, as on a Burrows-Wheeler transform.  Intervals of one suffix are dropped at once.  Bytes
   before the anchor and the common prefix after it add up to a repeated string once they reach
   200 bytes; there the expansion stops.
4. Each document's repeated strings are united and cut out.

The places of a very frequent anchor are split into parts.  Each part is searched by itself, and
its different strings are then counted over all parts by a 128-bit hash, so the work grows with
the number of places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.shingles import mix
from churnlab.sources.tables import ensure_checkpoint_dir

MIN_BYTES = 200
ANCHOR_BYTES = 64
#: Bits of a text's key.
KEY_BITS = 63
#: Places of an anchor in one part.
PART_PLACES = 4_000
#: Bytes indexed together.
BLOCK_BYTES = 2_000_000
_PLACE_BITS = np.uint64(24)
#: Texts are searched for anchors in slices of this size, so that a place fits its bits.
SLICE_BYTES = 8_000_000


def _repeats(keys: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Repeated bytes that need no counting over parts; each row is a group of its own there."""
    places = {"key": keys, "begin": begin, "end": end, "high": keys, "low": begin}
    return pd.DataFrame(places).assign(known=True, counted=False)


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _hashes(eight: np.ndarray, seed: int, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes (a multiple of 8) from each place; ``eight`` holds each place's first 8."""
    power, size, out, done = mix(eight + np.uint64(seed)), 8, None, 0
    while done < length:
        if length & size:
            out = power if out is None else _joined(out, power, done)
            done += size
        power, size = _joined(power, power, size) if done < length else power, size * 2
    return out


def _joined(first: np.ndarray, second: np.ndarray, by: int) -> np.ndarray:
    n = min(len(first), len(second) - by)
    return mix(first[:n] * np.uint64(0x9E3779B97F4A7C15) + second[by : by + n])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each run of 200-byte strings with one anchor: the anchor's hash, the run's first start, the
    bytes from there to the anchor, and the number of starts."""
    found = [_slice_anchors(text, a) for a in range(0, len(text) - MIN_BYTES + 1, SLICE_BYTES)]
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(x) for x in zip(*found))


def _slice_anchors(text: bytes, begin: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8, min(len(text) - begin, SLICE_BYTES + MIN_BYTES - 1), begin)
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64).ravel()
    n = len(data) - ANCHOR_BYTES + 1
    gram = _hashes(eight, 1, ANCHOR_BYTES)
    lowest = (gram >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
    width, window = 1, MIN_BYTES - ANCHOR_BYTES + 1
    while width * 2 <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if window > width:
        lowest = np.minimum(lowest[: width - window], lowest[window - width :])
    place = (lowest & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return gram[place[first]].view(np.int64), first + begin, place[first] - first, np.diff(np.append(first, len(place)))


def _extended(interval: np.ndarray, byte: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places and intervals of all strings c + w from those of w, for all bytes c at once.

    ``byte`` stands before each place.  Places of one interval keep their order, and only intervals
    whose places follow different bytes are sorted anew.  Intervals of one place are dropped.
    """
    if not len(places):
        return places, interval
    key = interval * 256 + byte
    same = interval[1:] == interval[:-1]
    first = np.flatnonzero(np.append(True, ~same))
    splits = np.logical_or.reduceat(np.append(False, same & (key[1:] != key[:-1])), first)
    if splits.any():
        sort = np.flatnonzero(np.repeat(splits, np.diff(np.append(first, len(key)))))
        by = sort[np.argsort(key[sort], kind="stable")]
        places, key = places.copy(), key.copy()
        places[sort], key[sort] = places[by], key[by]
    new = np.append(True, key[1:] != key[:-1])
    shared = ~(new & np.append(new[1:], True))
    return places[shared], np.cumsum(new)[shared]


def repeated_starts(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A number for the 200 bytes from each place of ``data`` if they also start at another place, else -1.

    ``data`` holds texts of the given ``begins`` and ``sizes``, each with its anchor after
    ``before`` bytes.  Equal strings have the anchor at the same distance from their start.
    """
    anchor = begins + before
    padded = np.append(data, np.zeros(MIN_BYTES, np.uint8))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, MIN_BYTES)[anchor]
    order = np.argsort(suffixes.view(f"S{MIN_BYTES}").ravel())
    suffixes, anchor, before, starts = suffixes[order], anchor[order], before[order], sizes[order] - MIN_BYTES + 1
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), MIN_BYTES)

    out, used = np.full(len(data), -1, np.int64), 0
    places = np.arange(len(anchor))
    interval = np.cumsum(np.append(0, common < ANCHOR_BYTES))
    for steps in range(MIN_BYTES - ANCHOR_BYTES + 1):
        if steps:
            inside = before[places] >= steps
            places, interval = places[inside], interval[inside]
            places, interval = _extended(interval, data[anchor[places] - steps], places)
        # An interval's places are in order of their suffixes, so equal strings are neighbours.
        whole = before[places] - steps < starts[places]
        at, of = places[whole], interval[whole]
        if len(at) < 2:
            continue
        run = np.cumsum(np.append(0, common < MIN_BYTES - steps))[at]
        same = (of[1:] == of[:-1]) & (run[1:] == run[:-1])
        number = np.cumsum(np.append(True, ~same)) + used
        twice = np.append(same, False) | np.append(False, same)
        out[anchor[at[twice]] - steps] = number[twice]
        used = number[-1]
    return out


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for begin in range(0, len(batch), 500):
            part = batch.iloc[begin : begin + 500]
            found = [anchors(_utf8(t)) for t in part["text"]]
            anchor, start, before, count = (np.concatenate(x) for x in zip(*found))
            keys = np.repeat(part["key"].to_numpy(), [len(f[0]) for f in found])
            yield pd.DataFrame({"key": keys, "anchor": anchor, "start": start, "before": before, "n": count})


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text around each shared anchor, with its part."""
    columns = ["anchor", "part", "split", "key", "start", "before", "text"]
    for batch in batches:
        rows = []
        for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
            data = _utf8(text)
            for w in wanted:
                start, parts = w["start"], w["parts"]
                around = data[start : start + w["n"] + MIN_BYTES - 1]
                rows.append((w["anchor"], (key * 31 + start) % parts, parts > 1, key, start, w["before"], around))
            if len(rows) > 50_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)


def _search(places: list[tuple], copied: list[bool] | None = None) -> Iterator[pd.DataFrame]:
    """The repeated bytes in ``places`` (key, start, before, text).

    With ``copied``, which says whether a place's text stands for several, also each different
    string with its hash and whether it is known to be repeated, to be counted over all parts.
    """
    data = np.frombuffer(b"".join([p[3] for p in places]), np.uint8)
    sizes = np.array([len(p[3]) for p in places])
    begins = np.cumsum(sizes) - sizes
    interval = repeated_starts(data, begins, sizes, np.array([p[2] for p in places], np.int64))
    edge = np.flatnonzero(np.diff(np.concatenate([[0], (interval >= 0).astype(np.int8), [0]])))
    keys, shifts = np.array([p[0] for p in places]), np.array([p[1] for p in places]) - begins

    def strings(first: np.ndarray, after: np.ndarray) -> pd.DataFrame:
        k = np.searchsorted(begins, first, "right") - 1
        return _repeats(keys[k], first + shifts[k], after + shifts[k] + MIN_BYTES - 1)

    yield strings(edge[::2], edge[1::2])
    if copied is not None:
        last = np.repeat(begins + sizes - MIN_BYTES, sizes)
        alone = np.flatnonzero((np.arange(len(data)) <= last) & (interval < 0))
        shared = np.flatnonzero(interval >= 0)
        shared = shared[np.unique(interval[shared], return_index=True)[1]]
        at = np.concatenate([alone, shared])
        known = np.concatenate([np.array(copied)[np.searchsorted(begins, alone, "right") - 1], np.full(len(shared), True)])
        eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64).ravel()
        high, low = (_hashes(eight, seed, MIN_BYTES)[at].view(np.int64) for seed in (2, 3))
        yield strings(at, at + 1).assign(high=high, low=low, known=known, counted=True)


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (r for batch in batches for r in batch.itertuples(index=False, name=None))
    held, size, equal = [], 0, []

    def known() -> pd.DataFrame:
        return _repeats(*np.array(equal, np.int64).T)

    for (_, _, split), group in groupby(rows, key=lambda r: r[:3]):
        by_text: dict[bytes, list[tuple[int, int, int]]] = {}
        for _, _, _, key, start, before, text in group:
            by_text.setdefault(text, []).append((key, start, before))
        # Where all bytes around an anchor are equal, so are all strings there.
        equal += [(k, s, s + len(t)) for t, places in by_text.items() if len(places) > 1 for k, s, _ in places]
        if len(equal) > 50_000:
            yield known()
            equal.clear()
        if len(by_text) == 1 and not split:
            continue
        places = [(*found[0], t) for t, found in by_text.items()]
        if split:
            yield from _search(places, [len(found) > 1 for found in by_text.values()])
            continue
        held += places
        size += sum(len(p[3]) for p in places)
        if size > BLOCK_BYTES:
            yield from _search(held)
            held, size = [], 0
    if equal:
        yield known()
    if held:
        yield from _search(held)


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
            data, done, kept, spans, last = _utf8(text), 0, [], 0, -1
            for run in [] if runs is None else runs:
                if run["begin"] > last:
                    kept.append(data[done : run["begin"]])
                    spans += 1
                done = last = max(done, run["end"])
            left = b"".join([*kept, data[done:]])
            rows.append((doc_id, len(data), len(data) - len(left), spans, left))
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def _with_keys(texts: DataFrame, key_bits: int) -> DataFrame:
    """``texts`` with a key that is equal for equal texts only.

    The key is short, as millions of passages carry it.  Where different texts have one, which
    happens to a handful among billions, all but the first get a number below 0 instead.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    key = F.shiftrightunsigned(F.xxhash64("digest"), 64 - key_bits)
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = texts.groupBy(key.alias("key")).agg(F.array_sort(F.collect_set("digest")).alias("found"))
    later = digests.where(F.size("found") > 1).select(F.explode(F.slice("found", 2, F.size("found"))).alias("digest"))
    own = later.withColumn("own", -F.row_number().over(Window.orderBy("digest")).cast("long")).checkpoint()
    if own.isEmpty():
        return texts.withColumn("key", key).drop("digest")
    return texts.join(F.broadcast(own), "digest", "left").withColumn("key", F.coalesce("own", key)).drop("digest", "own")


def remove_repeated_passages(docs: DataFrame, part_places: int = PART_PLACES, key_bits: int = KEY_BITS) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining UTF-8 bytes) of each row of ``docs``.

    Null text counts as empty.  Texts under 200 bytes stay whole.  Rows that repeat a text, with
    or without its doc_id, lose all of it.  Rows with one doc_id and different texts, or with a
    null doc_id, are told apart by their texts.  Other columns are ignored; an empty table gives
    no rows.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows are known by their text, so doc_ids may repeat or be null.
    rows = _with_keys(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")), key_bits)
    copies = F.count(F.lit(1)).alias("copies")
    # The only shuffle of whole texts: both joins below read it.
    texts = rows.groupBy("key").agg(F.first("text").alias("text"), F.min("doc_id").alias("doc_id"), copies)

    # Without nulls no filter sets the two uses of this table apart, so Spark makes it once.
    found = rows.select("key", "text").mapInPandas(_anchor_rows, "key long not null, anchor long not null, start int, before int, n int").distinct()
    parts = F.ceil(F.count(F.lit(1)) / part_places).cast("int").alias("parts")
    shared = found.groupBy("anchor").agg(parts, F.count(F.lit(1)).alias("places")).where("places > 1").drop("places")
    place = F.struct("anchor", "start", "before", "n", "parts")
    wanted = found.join(shared, "anchor").groupBy("key").agg(F.collect_list(place).alias("wanted"))
    places = texts.join(wanted, "key").mapInPandas(
        _places, "anchor long, part int, split boolean, key long, start int, before int, text binary"
    )
    strings = (
        places.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInPandas(_repeated, "key long, begin int, end int, high long, low long, known boolean, counted boolean")
    )
    # A string has at most one row for each part of its anchor's places.
    same = Window.partitionBy("high", "low")
    twice = F.max("known").over(same) | (F.count(F.lit(1)).over(same) > 1)
    repeated = strings.withColumn("twice", twice).where("not counted or (twice and not known)")
    runs = repeated.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("runs"))
    single = texts.join(runs, "key", "left").where("copies = 1").select("doc_id", "text", "runs")

    size = F.octet_length("text").cast("long")
    short = size < MIN_BYTES
    copied = rows.select("key", "doc_id", size.alias("n_bytes"), F.when(short, F.col("text")).alias("short"))
    copied = copied.join(rows.groupBy("key").agg(copies).where("copies > 1"), "key").select(
        "doc_id",
        "n_bytes",
        F.when(F.col("short").isNull(), F.col("n_bytes")).otherwise(0).alias("n_removed"),
        F.col("short").isNull().cast("long").alias("n_spans"),
        F.coalesce("short", F.lit("")).cast("binary").alias("kept"),
    )
    return single.mapInPandas(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").union(copied)
