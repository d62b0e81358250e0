"""Token ids on disk as compressed bit or byte planes with a chunk index.

Ids are small numbers in wide integers. Cut into fixed-size blocks and turned by 90 degrees, the
high bits of a block stand next to each other and compress to almost nothing. The format is a
folder with two Parquet tables, written by Spark tasks and therefore safe against lost ones:

``chunks``  one row per chunk: whole documents, their ids in blocks of ``block_ids`` (the last
            block of a chunk may be shorter), each block as 4 byte planes or 32 bit planes, each
            plane compressed with zstandard.
``index``   one row per written part: the position of its first id among all ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mentionflow.llm.pieces import PieceCodes
from mentionflow.llm.tables import table, worker_cache
from mentionflow.session import scratch_path

#: White space for Arrow but not for the tokenizers library.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The byte planes of unsigned 32-bit ids, lowest byte first, or their 32 bit planes."""
    octets = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if not bits:
        return [plane.tobytes() for plane in octets]
    return [np.packbits(plane >> bit & 1).tobytes() for plane in octets for bit in range(8)]


def from_planes(planes: list[bytes], size: int) -> np.ndarray:
    """The ids that :func:`to_planes` took apart."""
    if len(planes) == 4:
        octets = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    else:
        flat = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=size) for p in planes])
        octets = np.bitwise_or.reduce(flat.reshape(4, 8, size) << np.arange(8, dtype=np.uint8)[:, None], axis=1)
    return np.ascontiguousarray(octets.T).view("<u4").reshape(-1)


@worker_cache
def _encoder(model: str, by_word: bool):
    """A worker's function from texts to ids; kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    if not by_word:
        return encode
    suffix = json.loads(model)["model"].get("end_of_word_suffix")
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        """Words of letters, also before punctuation marks, are encoded many at a time and told apart by the tokens that end a word."""
        codes = {}
        plain = [w for w in words if suffix and w.rstrip(punctuation).isalpha()]
        groups = [plain[i:i + 500] for i in range(0, len(plain), 500)]
        for group, found in zip(groups, encode([" ".join(g) for g in groups])):
            after = np.flatnonzero(ends[np.frombuffer(found, "<u4")]) + 1
            last = np.cumsum([2 - w.isalpha() for w in group])  # the marks after a word are one of their own
            if len(after) == last[-1]:  # else a letter of theirs ends words
                after = after[last - 1]
                codes.update(zip(group, (found[4 * a:4 * b] for a, b in zip([0, *after.tolist()], after.tolist()))))
        others = [w for w in words if w not in codes]
        codes.update(zip(others, encode(others)))
        return [codes[w] for w in words]

    codes = PieceCodes(encode_words)

    def encode_texts(texts: list[str]) -> list[bytes]:
        found = list(codes.spaced(texts))
        for i in [i for i, text in enumerate(texts) if SEPARATORS.search(text)]:
            found[i] = encode(texts[i:i + 1])[0]
        return found

    return encode_texts


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", by_word: bool = False, bits: bool = False,
                 block_ids: int = 65_536, chunk_ids: int = 1_048_576) -> None:
    """Encode all texts and write their ids to ``path`` in ascending order of ``id_col``.

    Each document ends with ``end_id``, so null and empty texts have one id. Null ids come
    first; rows with equal ids are ordered by a hash of their text. ``by_word`` encodes each
    distinct word once; it is right for tokenizers that drop white space and never merge across
    it. ``bits`` stores bit planes instead of byte planes.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    ending = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(model.value, by_word)
        pack = zstandard.ZstdCompressor(level=3).compress
        part, start, chunk, size, ids, names = TaskContext.get().partitionId(), 0, 0, 0, [], []

        def row() -> pd.DataFrame:
            flat = np.frombuffer(b"".join(ids), "<u4")
            planes = [pack(p) for i in range(0, len(flat), block_ids) for p in to_planes(flat[i:i + block_ids], bits)]
            return pd.DataFrame({"part": [part], "chunk": [chunk], "start": [start], "n_ids": [len(flat)],
                                 "block_ids": [block_ids], "docs": [names], "lengths": [[len(x) // 4 for x in ids]],
                                 "planes": [planes]})

        for batch in batches:
            for first in range(0, len(batch), 1000):
                texts = batch["text"].iloc[first:first + 1000].tolist()
                for name, code in zip(batch["id"].iloc[first:first + 1000], encode(texts)):
                    ids.append(code + ending)
                    names.append(None if pd.isna(name) else name)
                    size += len(ids[-1]) // 4
                    if size >= chunk_ids:
                        yield row()
                        start, chunk, size, ids, names = start + size, chunk + 1, 0, [], []
        if ids:
            yield row()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    if kind in ("tinyint", "smallint", "int", "bigint"):  # pandas would turn these into floats beside a null
        rows = rows.withColumn("id", F.col("id").cast("string"))
    ordered = (rows.repartitionByRange(F.col("id").cast(kind), F.xxhash64("text"))
               .sortWithinPartitions(F.col("id").cast(kind), F.xxhash64("text")))
    schema = ("part int, chunk int, start long, n_ids long, block_ids int, docs array<string>, "
              "lengths array<long>, planes array<binary>")
    (ordered.mapInPandas(chunks, schema)
     .withColumn("docs", F.col("docs").cast(f"array<{kind}>")).write.parquet(f"{path}/chunks"))
    written = docs.sparkSession.read.parquet(f"{path}/chunks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each written part
    (written.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
     .withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{path}/index"))


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a folder of token planes: ``id_col, start, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit
    integers. An empty folder gives no rows.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for x in batch.itertuples():
                sizes = [min(x.block_ids, x.n_ids - i) for i in range(0, x.n_ids, x.block_ids)]
                width = len(x.planes) // len(sizes)
                ids = b"".join(from_planes([unpack(p) for p in x.planes[i * width:(i + 1) * width]], n).tobytes()
                               for i, n in enumerate(sizes))
                ends = np.cumsum(x.lengths)
                starts = ends - x.lengths
                yield pd.DataFrame({"part": x.part, "place": np.arange(len(ends)), "chunk": x.chunk,
                                    "start": x.start + starts,
                                    "ids": [ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())],
                                    "id": x.docs})

    chunks = spark.read.parquet(f"{path}/chunks")
    kind = chunks.schema["docs"].dataType.elementType.simpleString()
    index = spark.read.parquet(f"{path}/index").select("part", "first_id")
    found = chunks.withColumn("docs", F.col("docs").cast("array<string>")).mapInPandas(
        documents, "part int, chunk int, place int, start long, ids binary, id string")
    # The index has one short row for each task that wrote, whatever the size of the texts.
    return found.join(F.broadcast(index), "part").select(
        F.col("id").cast(kind).alias(id_col), (F.col("first_id") + F.col("start")).alias("start"), "ids")


def token_planes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as byte planes, read them back and return their checksums."""
    path = scratch_path(spark, "token-planes")
    write_tokens(table(spark, tables_dir, "documents"), path, end_id=2, by_word=True,
                 tokenizer_file=os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
