"""Repeated passages: remove what an earlier document already says, byte for byte.

A byte goes if a string of `length` bytes over it also starts in a document with
a smaller doc_id. Matches are found with suffix arrays, spread over the cluster:

1. Every string of that length is assigned to an anchor, the short string inside
   it with the smallest hash. Equal strings have equal anchors, so all their
   copies meet under one key. An anchor serves about twenty neighbouring strings.
2. Anchors are counted by hash alone; only those in two documents or more go on.
3. The stretches of text around these anchors meet by anchor. Equal stretches are
   settled at once; an enhanced suffix array of the others is scanned with a stack
   for its tree of common prefixes. A node is a maximal repeat if its occurrences
   continue differently to the left, and is reported with all its occurrences.
4. The reported spans are joined to their documents and cut out.

Each task first settles what repeats within its own rows, so a passage that a
third of all documents share reaches the others as a few rows per task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import checkpointed

ANCHOR = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
BYTES_PER_BUCKET = 8_000_000


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's stretches: first string, end of the last string, and anchor key of each.

    A stretch holds neighbouring strings of `length` bytes with the same anchor.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    shift = 1
    while shift < ANCHOR:
        hashes = hashes[:-shift] * (MIX + np.uint64(2 * shift)) + hashes[shift:]
        hashes ^= hashes >> np.uint64(31)
        shift *= 2
    hashes *= MIX
    # Upper half: hash, lower half: place. The smallest is the anchor, the leftmost of equals.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, step = length - ANCHOR + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step :])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    last = np.concatenate([first[1:], [len(place)]]) - 1
    keys = hashes[place[first]]
    return first, last + length, (keys ^ (keys >> np.uint64(29))) * MIX


def _parts(batches: Iterator[pd.DataFrame], rows: int = 2000) -> Iterator[pd.DataFrame]:
    """Smaller batches, since positions take several times the memory of their text."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def _split(values: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The distinct buckets of rows sorted by bucket, and where each one lies."""
    cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(values)]
    return buckets[cuts[:-1]] if len(values) else buckets, [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]


def _anchor_blocks(length: int, n_buckets: int):
    """Per bucket of anchors, one row with the anchors of a batch. Negative buckets hold anchors known to repeat."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            found = [stretches(text.encode("utf-8", "replace"), length) for text in batch["text"]]
            sizes = [len(first) for first, _, _ in found]
            if not sum(sizes):
                continue
            keys = np.concatenate([key for _, _, key in found])
            docs = np.repeat(batch["doc_id"].to_numpy(), sizes)
            starts = np.concatenate([first for first, _, _ in found]).astype(np.int32)
            order = np.argsort(keys, kind="stable")
            keys, docs, starts = keys[order], docs[order], starts[order]
            group = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
            count = np.diff([*group, len(keys)])
            low, high = np.minimum.reduceat(docs, group), np.maximum.reduceat(docs, group)
            sure = np.repeat((count > 4) & (low < high), count)
            # Of an anchor known to repeat, other tasks only need to see one occurrence in each of two documents.
            shown = np.zeros(len(keys), bool)
            for outer in (low, high):
                at = np.flatnonzero(docs == np.repeat(outer, count))
                shown[at[np.unique(keys[at], return_index=True)[1]]] = True
            buckets = (keys % np.uint64(n_buckets)).astype(np.int64)
            keep = np.concatenate([np.flatnonzero(~sure | shown), np.flatnonzero(sure)])
            spread = -1 - (docs[sure] % n_buckets)
            buckets = np.concatenate([buckets[~sure | shown], spread])
            order = np.lexsort((docs[keep], buckets))
            keep, buckets = keep[order], buckets[order]
            short = (keys[keep] >> np.uint64(32)).astype(np.uint32)
            names, parts = _split(keep, buckets)
            yield pd.DataFrame(
                {
                    "bucket": names,
                    "keys": [short[part].tobytes() for part in parts],
                    "docs": [np.diff(docs[keep[part]], prepend=0).tobytes() for part in parts],
                    "starts": [starts[keep[part]].tobytes() for part in parts],
                }
            )

    return blocks


def _repeated(group: pd.DataFrame) -> pd.DataFrame:
    """Of a bucket's anchors, those that occur in two documents or more."""
    keys = np.frombuffer(b"".join(group["keys"]), np.uint32)
    docs = np.concatenate([np.frombuffer(part, np.int64).cumsum() for part in group["docs"]])
    starts = np.frombuffer(b"".join(group["starts"]), np.int32)
    if group["bucket"].iloc[0] >= 0:
        order = np.argsort(keys, kind="stable")
        first = np.concatenate([[0], np.flatnonzero(np.diff(keys[order])) + 1])
        ordered = docs[order]
        several = np.minimum.reduceat(ordered, first) < np.maximum.reduceat(ordered, first)
        chosen = order[np.repeat(several, np.diff([*first, len(keys)]))]
        docs, starts = docs[chosen], starts[chosen]
    return pd.DataFrame({"doc_id": docs, "start": starts})


class _Stretches:
    """Distinct stretches with the places where their first document has them; others are settled as spans."""

    def __init__(self):
        self.first: dict[bytes, int] = {}
        self.places: dict[bytes, list[int]] = {}
        self.keys: dict[bytes, int] = {}
        self.spans: list[tuple[int, int, int]] = []

    def add(self, data: bytes, key: int, doc: int, start: int) -> None:
        known = self.first.get(data)
        if known is None:
            self.first[data], self.places[data], self.keys[data] = doc, [start], key
        elif known == doc:
            self.places[data].append(start)
        elif known < doc:
            self.spans.append((doc, start, start + len(data)))
        else:
            self.spans += [(known, place, place + len(data)) for place in self.places[data]]
            self.first[data], self.places[data] = doc, [start]


def _stretch_blocks(length: int, n_buckets: int):
    """Per bucket, one row with a batch's distinct stretches around repeated anchors; spans settled here in negative buckets."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            known = _Stretches()
            for doc, text, wanted in zip(batch["doc_id"], batch["text"], batch["starts"], strict=True):
                data = text.encode("utf-8", "replace")
                first, end, keys = stretches(data, length)
                chosen = np.searchsorted(first, np.unique(wanted))
                for a, b, key in zip(first[chosen].tolist(), end[chosen].tolist(), keys[chosen].tolist(), strict=True):
                    known.add(data[a:b], key, doc, a)
            rows = defaultdict(list)
            for data, doc in known.first.items():
                key = known.keys[data]
                rows[key % n_buckets] += [(data, key >> 32, doc, start) for start in known.places[data]]
            out = [
                (
                    bucket,
                    b"".join(row[0] for row in part),
                    np.array([len(row[0]) for row in part], np.int32).tobytes(),
                    np.array([row[1] for row in part], np.uint32).tobytes(),
                    np.array([row[2] for row in part], np.int64).tobytes(),
                    np.array([row[3] for row in part], np.int32).tobytes(),
                )
                for bucket, part in rows.items()
            ]
            if known.spans:
                docs, starts, ends = merge_spans(np.array(known.spans, np.int64))
                sizes = (ends - starts).astype(np.int32)
                out.append((-1 - int(docs[0]) % n_buckets, b"", sizes.tobytes(), b"", docs.tobytes(), starts.astype(np.int32).tobytes()))
            yield pd.DataFrame(out, columns=["bucket", "data", "sizes", "keys", "docs", "starts"])

    return blocks


def merge_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (document, start, end), with those that touch or overlap joined."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    # Documents are laid end to end, so that one running maximum serves them all.
    offset = np.cumsum(np.diff(spans[:, 0], prepend=spans[0, 0]) != 0) * (int(spans[:, 2].max()) + 2)
    reach = np.maximum.accumulate(spans[:, 2] + offset)
    new = np.concatenate([[True], spans[1:, 1] + offset[1:] > reach[:-1]])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(spans)]]) - 1
    return spans[first, 0], spans[first, 1], reach[last] - offset[last]


def maximal_repeats(texts: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Maximal repeats of at least `length` bytes: size, and the text and place of every occurrence.

    Texts are UTF-8, which has no byte 255; it stands in for byte 0, so that 0 can mark a text's end.
    """
    sizes = np.array([len(text) for text in texts])
    width = int(sizes.max())
    table = np.zeros((len(texts), 2 * width), np.uint8)
    table[:, :width][np.arange(width) < sizes[:, None]] = np.frombuffer(b"".join(texts).replace(b"\0", b"\xff"), np.uint8)
    count = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    suffixes = np.lib.stride_tricks.sliding_window_view(table, width, axis=1)[owner, place]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    suffixes, owner, place = suffixes[order], owner[order], place[order]
    differs = (suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == 0)
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    # What stands to the left; a text's start differs from everything, itself included.
    left = np.where(place > 0, table[owner, np.maximum(place - 1, 0)].astype(np.int64), -1 - np.arange(len(owner)))
    changes = np.concatenate([[0], np.cumsum(np.diff(left) != 0)])
    stack: list[tuple[int, int]] = []  # common prefix and first row of the open nodes
    for row in np.flatnonzero((common >= length) | np.concatenate([[False], common[:-1] >= length])).tolist() + [len(common)]:
        here = int(common[row]) if row < len(common) and common[row] >= length else 0
        begin = row
        while stack and stack[-1][0] > here:
            size, begin = stack.pop()
            if changes[row] > changes[begin]:
                yield size, owner[begin : row + 1], place[begin : row + 1]
        if here and (not stack or stack[-1][0] < here):
            stack.append((here, begin))


def _spans(length: int):
    """The spans of a bucket's stretches that an earlier document holds too."""

    def spans(group: pd.DataFrame) -> pd.DataFrame:
        sizes = np.frombuffer(b"".join(group["sizes"]), np.int32)
        docs = np.frombuffer(b"".join(group["docs"]), np.int64)
        starts = np.frombuffer(b"".join(group["starts"]), np.int32)
        if group["bucket"].iloc[0] < 0:
            return pd.DataFrame({"doc_id": docs, "start": starts, "stop": starts + sizes})
        data, keys = b"".join(group["data"]), np.frombuffer(b"".join(group["keys"]), np.uint32)
        known, at = _Stretches(), 0
        for size, key, doc, start in zip(sizes.tolist(), keys.tolist(), docs.tolist(), starts.tolist(), strict=True):
            known.add(data[at : at + size], key, doc, start)
            at += size
        # An anchor with one stretch left is settled. The others are compared, a bounded number of bytes at a time.
        by_key = defaultdict(list)
        for text, key in known.keys.items():
            by_key[key].append(text)
        found, part = known.spans, []
        groups = [texts for texts in by_key.values() if len(texts) > 1]
        for number, texts in enumerate(groups):
            part += texts
            if len(part) < 5000 and number + 1 < len(groups):
                continue
            first = np.array([known.first[text] for text in part])
            for size, owners, places in maximal_repeats(part, length):
                earliest = first[owners].min()
                for owner, place in zip(owners.tolist(), places.tolist(), strict=True):
                    if first[owner] > earliest:
                        found += [(int(first[owner]), s + place, s + place + size) for s in known.places[part[owner]]]
            part = []
        if not found:
            return pd.DataFrame({"doc_id": [], "start": [], "stop": []}, dtype="int64")
        return pd.DataFrame(dict(zip(("doc_id", "start", "stop"), merge_spans(np.array(found, np.int64)), strict=True)))

    return spans


def _texts(docs: DataFrame) -> DataFrame:
    """Documents with an id. Every join below starts from this same table, so Spark shuffles the texts once."""
    return docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _first_copies(texts: DataFrame) -> DataFrame:
    """The smallest doc_id of each distinct text."""
    return texts.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("doc_id").alias("doc_id")).select("doc_id")


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Spans (doc_id, start, stop) of bytes that a document with a smaller doc_id holds too, in parts that may overlap.

    Exact copies of an earlier document are left out: all of their bytes repeat.
    """
    texts = _texts(docs)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 16 + total // BYTES_PER_BUCKET
    firsts = texts.join(_first_copies(texts), "doc_id")
    anchors = firsts.mapInPandas(_anchor_blocks(length, n_buckets), "bucket long, keys binary, docs binary, starts binary")
    repeated = anchors.groupBy("bucket").applyInPandas(_repeated, "doc_id long, start int")
    wanted = repeated.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    blocks = texts.join(wanted, "doc_id").mapInPandas(
        _stretch_blocks(length, n_buckets), "bucket long, data binary, sizes binary, keys binary, docs binary, starts binary"
    )
    return blocks.groupBy("bucket").applyInPandas(_spans(length), "doc_id long, start long, stop long")


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes).

    NULL texts are empty. Strings are judged on the input, not on what is left
    of it. Of rows that repeat a doc_id none is earlier than the other, so
    nothing is removed between them. Rows without a doc_id are kept whole, and so
    are those whose doc_id stands for several texts; other rows aren't held against them.
    """
    hashes = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"))
    unclear = checkpointed(hashes.where("doc_id is not null and a != b").select("doc_id"))
    whole = docs.where("doc_id is null").select("doc_id", "text")
    if not unclear.isEmpty():
        whole = whole.unionByName(docs.select("doc_id", "text").join(unclear, "doc_id", "left_semi"))
        docs = docs.join(unclear, "doc_id", "left_anti")
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list("start").alias("a"), F.collect_list("stop").alias("b"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            rows = []
            for text, first, a, b in zip(batch["text"], batch["first"], batch["a"], batch["b"], strict=True):
                data = text.encode("utf-8", "replace")
                if not first and len(data) >= length:
                    rows.append((len(data), len(data), 1, b""))
                    continue
                if a is None or not len(a):
                    rows.append((len(data), 0, 0, data))
                    continue
                _, starts, ends = merge_spans(np.stack([np.zeros(len(a), np.int64), a, b], axis=1))
                kept = b"".join(data[x:y] for x, y in zip([0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True))
                rows.append((len(data), len(data) - len(kept), len(starts), kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    texts = _texts(docs)
    first = _first_copies(texts).select("doc_id", F.lit(True).alias("first"))
    marked = texts.join(first, "doc_id", "left").join(spans, "doc_id", "left").withColumn("first", F.coalesce("first", F.lit(False)))
    unnamed = whole.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("first"), *[F.lit(None).cast("array<long>").alias(c) for c in "ab"]
    )
    return marked.unionByName(unnamed).mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
