"""Byte-level BPE: encode texts by a vocabulary's ranks and decode the ids again.

A piece of text is merged over a segment tree: leaf i holds the rank of the pair
that starts at byte i, inner nodes the smallest rank below them, leftmost first.
The root is the next pair to merge, and a merge changes three leaves at most,
so a piece of n bytes takes O(n log n) however long it is. The trees of many
pieces are rows of one array and go through their merges together.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_REMEMBERED = 400_000
NEVER = np.iinfo(np.int64).max


# The split pattern that belongs to the rank files: contractions, then words,
# numbers and symbols with the space before them, then white space.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Most texts are Latin letters and common punctuation. For them the same pattern
# is spelled out over these characters, which the standard library matches faster.
COMMON = [chr(c) for c in [*range(0x250), *range(0x2010, 0x2028)]]


def _common_pattern() -> re.Pattern:
    def members(kinds: str) -> str:
        return "".join(re.escape(c) for c in COMMON if unicodedata.category(c)[0] in kinds and c not in space)

    space = "\t\n\x0b\x0c\r \x85\xa0"
    letters, numbers = members("L"), members("N")
    return re.compile(
        rf"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{numbers}]+| ?[{members('CMPSZ')}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """The ranks in a .tiktoken file: per line a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """Encodes and decodes with one vocabulary, remembering the ids of pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split_any = regex.compile(PATTERN).findall
        self.split_common = _common_pattern().findall
        self.uncommon = re.compile(rf"[^{COMMON[0]}-{COMMON[0x24F]}{COMMON[0x250]}-{COMMON[-1]}]").search
        self.known: dict[str, tuple[int, ...]] = {}
        self.byte_ids = np.array([*(ranks[bytes([b])] for b in range(256)), -1], np.int64)
        self.byte_pairs = np.full((257, 257), NEVER)  # ranks of two bytes; 256 stands for none
        pairs = {
            (ranks[token[:i]] << 32) + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[key] for key in self.pairs.tolist()], np.int64)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0], token[1]] = rank

    def split(self, text: str) -> list[str]:
        return self.split_any(text) if self.uncommon(text) else self.split_common(text)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text. Special tokens in a text are ordinary text."""
        split = [self.split(text) for text in texts]
        found = [list(map(self.known.get, pieces)) for pieces in split]
        gaps = [[i for i, ids in enumerate(row) if ids is None] if None in row else [] for row in found]
        new = {pieces[i] for pieces, missing in zip(split, gaps, strict=True) for i in missing}
        if len(self.known) + len(new) > MAX_REMEMBERED:
            self.known.clear()
        self._learn(new)
        for pieces, row, missing in zip(split, found, gaps, strict=True):
            for i in missing:
                row[i] = self.known[pieces[i]]
        return [list(chain.from_iterable(row)) for row in found]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _learn(self, pieces: set[str]) -> None:
        coded = [(piece, piece.encode("utf-8", "replace")) for piece in pieces]
        self.known.update((piece, (self.ranks[data],)) for piece, data in coded if data in self.ranks)
        rest = sorted((x for x in coded if x[1] not in self.ranks), key=lambda x: len(x[1]))
        for bits, group in groupby(rest, key=lambda x: (len(x[1]) - 1).bit_length()):
            same = list(group)
            at_once = max(1, 2**18 >> bits)
            for at in range(0, len(same), at_once):
                part = same[at : at + at_once]
                merged = self._merge([data for _, data in part], 1 << bits)
                self.known.update(zip((piece for piece, _ in part), merged, strict=True))

    def _pair_leaves(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
        """Leaves of pairs of ids (-1: none): rank and place as one number, NEVER if they don't merge."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        merges = (left >= 0) & (right >= 0) & (self.pairs[at] == keys)
        return np.where(merges, self.pair_ranks[at] * size + start, NEVER)

    def _merge(self, pieces: list[bytes], size: int) -> list[tuple[int, ...]]:
        """Ids of pieces of at most `size` bytes, a power of two: one tree per row."""
        lengths = np.array([len(piece) for piece in pieces])
        data = np.full((len(pieces), size + 1), 256)
        data[:, :size][np.arange(size) < lengths[:, None]] = np.frombuffer(b"".join(pieces), np.uint8)
        ids = self.byte_ids[data]
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (len(pieces), 1))
        before = np.tile(np.arange(-1, size), (len(pieces), 1))
        tree = np.full((len(pieces), 2 * size), NEVER)
        ranks = self.byte_pairs[data[:, :-1], data[:, 1:]]
        tree[:, size:] = np.where(ranks == NEVER, NEVER, np.minimum(ranks, 2**40) * size + np.arange(size))
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        rows = np.arange(len(pieces))
        while len(rows := rows[tree[rows, 1] != NEVER]):
            rank, start = np.divmod(tree[rows, 1], size)
            gone = after[rows, start]
            following, previous = after[rows, gone], before[rows, start]
            ids[rows, start], ids[rows, gone] = rank, -1  # a merged pair's rank is its token's id
            after[rows, start], before[rows, following] = following, start
            first = previous < 0
            left = np.where(first, -1, ids[rows, previous])
            tree[rows, size + gone] = NEVER
            tree[rows, size + start] = self._pair_leaves(rank, ids[rows, following], start, size)
            tree[rows[~first], size + previous[~first]] = self._pair_leaves(left, rank, previous, size)[~first]
            node = size + np.stack([gone, start, np.where(first, start, previous)])
            for _ in range(size.bit_length() - 1):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        used = ids >= 0
        flat, ends = ids[used].tolist(), np.cumsum(used.sum(axis=1)).tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends, strict=False)]


def round_trip(docs: DataFrame, ranks: dict[bytes, int], keep_text: bool = False) -> DataFrame:
    """Encode every text and decode its ids: doc_id, ids array<int>, decoded binary, and the text if asked for.

    NULL counts as empty and gives no ids; repeated rows give equal ids.
    Special tokens in a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # the ids of a whole batch could outgrow its texts
                part = batch.slice(at, 256)
                coded = coder.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, coded)])
                ids = np.fromiter(chain.from_iterable(coded), np.int32, ends[-1])
                columns = {
                    "doc_id": part.column("doc_id"),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                    "decoded": pa.array([coder.decode(row) for row in coded], pa.binary()),
                }
                if keep_text:
                    columns["text"] = part.column("text")
                yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(code, "doc_id long, ids array<int>, decoded binary" + ", text string" * keep_text)
