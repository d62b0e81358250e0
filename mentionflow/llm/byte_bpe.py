"""Byte-level BPE encoding and decoding by replaying the merges over a whole vocabulary at once.

Every task collects the distinct pieces of its texts and lays them out as one long row of byte
symbols. An inverted index holds, for each mergeable pair, the positions where it stands. The
merges are then applied in rank order: one merge touches all its positions together and only
their neighbours are looked up again. The outcome equals encoding each piece on its own.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.pieces import PieceCodes
from mentionflow.llm.tables import map_small_frames, table, worker_cache

#: How the rank files of this kind cut a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.iinfo(np.int64).max


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of ``base64 rank``."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines()) if a}


class MergeReplay:
    """Encodes many pieces together; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.base = max(ranks.values()) + 2
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {ranks[t[:i]] * self.base + ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, NONE where it never merges."""
        code = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        return np.where(self.pairs[at] == code, self.merged[at], NONE)

    def one(self, piece: bytes) -> list[int]:
        """The ids of a single piece, merging its lowest ranked pair again and again."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], NONE), i) for i in range(len(parts) - 1))
            if rank == NONE:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        raw = [p.encode() for p in pieces]
        out = [self.ranks[p].to_bytes(4, "little") if p in self.ranks else b"" for p in raw]
        rest = [i for i, code in enumerate(out) if not code and raw[i]]
        if rest:
            for i, code in zip(rest, self._replay([raw[i] for i in rest])):
                out[i] = code
        return out

    def _replay(self, pieces: list[bytes]) -> list[bytes]:
        # One symbol per byte, and after each piece a stop symbol that no pair contains.
        lengths = np.array([len(p) for p in pieces])
        owner = np.repeat(np.arange(len(pieces)), lengths + 1)
        stops = np.cumsum(lengths + 1) - 1
        size = len(owner)
        symbol = np.full(size + 1, self.base - 1, np.int64)
        inside = np.ones(size, bool)
        inside[stops] = False
        symbol[:size][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        rank = np.full(size + 1, NONE)
        rank[:size] = self.rank_of(symbol[:size], symbol[1:])
        alive = np.append(inside, False)

        waiting: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def index(positions: np.ndarray) -> None:
            positions = positions[rank[positions] != NONE]
            if not len(positions):
                return
            positions = positions[np.argsort(rank[positions], kind="stable")]
            found = rank[positions]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for r, group in zip(found[np.append(0, cuts)].tolist(), np.split(positions, cuts)):
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(queue, r)
                waiting[r].append(group)

        index(np.arange(size))
        early: set[int] = set()
        while queue:
            now = heapq.heappop(queue)
            groups = waiting.pop(now)
            at = groups[0] if len(groups) == 1 else np.unique(np.concatenate(groups))
            at = at[rank[at] == now]
            if (rank[after[at]] == now).any():  # pairs that overlap, as in "aaa": the first one wins
                kept = []
                for p in np.sort(at).tolist():
                    if rank[p] == now:
                        kept.append(p)
                        rank[after[p]] = NONE
                at = np.array(kept)
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = now
            alive[gone] = False
            rank[gone] = NONE
            after[at] = after[gone]
            before[after[at]] = at
            touched = np.unique(np.concatenate([at, before[at]]))
            touched = touched[touched >= 0]
            rank[touched] = self.rank_of(symbol[touched], symbol[after[touched]])
            if (lower := rank[touched] < now).any():  # such a merge comes before later ones of this rank
                early.update(owner[touched[lower]].tolist())
            index(touched)

        ids = symbol[alive].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(owner[alive[:size]], minlength=len(pieces))) * 4
        out = [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        for i in early:
            out[i] = np.array(self.one(pieces[i]), "<u4").tobytes()
        return out


@worker_cache
def _codec(lines: bytes, pattern: str) -> tuple[PieceCodes, object, list[bytes]]:
    """A worker's encoder, its piece splitter and the bytes of each id; kept between tasks."""
    ranks = read_ranks(lines)
    vocabulary = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    return PieceCodes(MergeReplay(ranks).encode, limit=150_000), regex.compile(pattern).findall, vocabulary


def encode_texts(docs: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text and decode the ids again: ``id_col, ids, decoded``.

    ``ids`` are little-endian unsigned 32-bit integers; ``decoded`` are the bytes these ids
    stand for, the text in UTF-8. Null texts count as empty and give empty values; repeated rows
    and null ids stay as they are; other columns are not read. The rank file is read once on the
    driver; its size doesn't depend on the texts.
    """
    with open(ranks_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, split, vocabulary = _codec(shared.value, pattern)
        for part in batches:
            ids = list(codes.texts(split, part["text"].tolist()))
            decoded = [b"".join(map(vocabulary.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in ids]
            yield pd.DataFrame({"id": part["id"], "ids": ids, "decoded": decoded})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = map_small_frames(rows, encode, f"id {kind}, ids binary, decoded binary", rows=250, keep=_codec)
    return encoded.withColumnRenamed("id", id_col)


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Length and digests of what :func:`encode_texts` returns."""
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_bpe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document under the multilingual byte-level vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoding_digests(encode_texts(table(spark, tables_dir, "documents"), ranks))
