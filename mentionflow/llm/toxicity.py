"""Toxicity scores from compression distances.

Two zstandard dictionaries are trained, one on ordinary text and one on toxic text. A window of a
text, here one word after a fixed opening, that shrinks more when the toxic dictionary is added
resembles toxic text. A document's score comes from how many of its windows gain how many bytes;
the thresholds are calibrated by a logistic regression on labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.sampling import held_out, sample_per_label
from mentionflow.llm.tables import table, worker_cache

#: Gains of more bytes than this count as this many.
MOST = 10
EDGES = b".,;:!?()"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def beginnings(word: bytes) -> set[bytes]:
    """A space and the first letters of a word, for several lengths."""
    word = b" " + word
    return {word[:n] for n in range(5, 10)} if len(word) > 4 else {word}


def _spread(texts: Sequence[list[bytes]]) -> Counter:
    """In how many texts each beginning of a word occurs."""
    found: Counter = Counter()
    for words in texts:
        found.update(set().union(*map(beginnings, set(words))) if words else ())
    return found


def train_dictionaries(toxic: Sequence[str], ordinary: Sequence[str], *, toxic_bytes: int = 16_384,
                       ordinary_bytes: int = 2_048, least_texts: int = 5, ratio: float = 20.0) -> tuple[bytes, bytes, bytes]:
    """The toxic and the ordinary dictionary and the opening of all windows, from distinct texts of both kinds.

    Toxic texts consist mostly of ordinary words. Their dictionary is trained on the words that
    begin like those of at least ``least_texts`` toxic texts, ``ratio`` times as common there as in
    ordinary ones. A dictionary is empty where there is too little to train on.
    """
    toxic_words, ordinary_words = [words_of(t) for t in toxic], [words_of(t) for t in ordinary]
    here, there = _spread(toxic_words), _spread(ordinary_words)
    least = ratio * len(toxic_words) / max(1, len(ordinary_words))
    typical = {x for x, n in here.items() if n >= least_texts and n > least * (there[x] + 0.5)}
    kept = [[w for w in dict.fromkeys(words) if beginnings(w) & typical] for words in toxic_words]
    samples = [b" " + b" ".join(words) + b" " for words in kept if words] + [b" " + w for words in kept for w in words]
    dictionaries = _trained(toxic_bytes, samples), _trained(ordinary_bytes, [b" ".join(words) for words in ordinary_words])
    return *dictionaries, best_opening(*dictionaries, Counter(w for words in kept for w in words), Counter(w for words in ordinary_words for w in words))


def best_opening(toxic: bytes, ordinary: bytes, typical: Counter, common: Counter, words: int = 300) -> bytes:
    """The piece of the ordinary dictionary after which toxic words gain most and ordinary words least.

    Compressors save whole bytes and nothing at all on very short input. Which words gain
    therefore depends on what stands before them.
    """
    def gain(opening: bytes) -> float:
        gains = Gains(toxic, ordinary, opening)
        sides = [[min(3, gains[w]) * n for w, n in side.most_common(words)] for side in (typical, common)]
        return sum(sides[0]) / max(1, sum(n for _, n in typical.most_common(words))) - sum(sides[1]) / max(1, sum(n for _, n in common.most_common(words)))

    openings = [ordinary[i:i + n] for n in (16, 24, 32, 48) for i in range(len(ordinary) // 2, len(ordinary) - n, max(1, len(ordinary) // 32))]
    return max(openings, key=gain, default=b"")


def _trained(size: int, samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples
        return b""


class Gains(dict):
    """Bytes that a word gains from the toxic dictionary, computed when first asked for."""

    def __init__(self, toxic: bytes, ordinary: bytes, opening: bytes):
        super().__init__()
        # The ordinary part stands last in both, so that ordinary matches cost the same.
        self.plain, self.both = self._compressor(ordinary), self._compressor(toxic + ordinary)
        self.opening = opening

    @staticmethod
    def _compressor(content: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            19, source_size=64, dict_size=len(content), min_match=3, write_content_size=False, write_checksum=False, write_dict_id=False)
        if not content:
            return zstandard.ZstdCompressor(compression_params=settings).compress
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary).compress

    def __missing__(self, word: bytes) -> int:
        core = word.strip(EDGES)
        if core != word:
            gain = self[core]
        else:
            window = self.opening + b" " + word + b" "
            gain = min(MOST, max(0, len(self.plain(window)) - len(self.both(window))))
        self[word] = gain
        return gain

    def profile(self, text: str | None, limit: int = 500_000) -> np.ndarray:
        """Number and share of windows that gain at least 1, 2, ... bytes, and the text's length."""
        if len(self) > limit:
            self.clear()
        words = words_of(text)
        counts = np.bincount(np.fromiter(map(self.__getitem__, words), np.int64, len(words)), minlength=MOST + 1)
        least = counts[::-1].cumsum()[::-1][1:]
        return np.concatenate([np.log1p(least), np.sqrt(least / max(1, len(words))), [np.log1p(len(words))]])


def calibrate(profiles: np.ndarray, toxic: np.ndarray, share: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights of a logistic regression, by Newton's method.

    ``share`` says how much each text counts.
    """
    centre, scale = profiles.mean(axis=0), profiles.std(axis=0) + 1e-6
    x = np.column_stack([np.ones(len(profiles)), (profiles - centre) / scale])
    weights, ridge = np.zeros(x.shape[1]), penalty * len(x) * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights = weights - np.linalg.solve((x.T * (share * p * (1 - p))) @ x + ridge, x.T @ (share * (p - toxic)) + ridge @ weights)
    return centre, scale, weights


def train_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   texts_per_label: int = 4000) -> tuple | None:
    """A model for :func:`score_toxicity`, from the texts of ``docs`` that ``labels`` says are toxic (1) or not (0).

    About ``texts_per_label`` texts of each label are brought to the driver, chosen by a hash of
    the text; copies count once, as toxic if one of them is. With fewer than two labels all texts score 0.
    """
    texts = docs.where(F.col(text_col).isNotNull())
    hashes = texts.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    labelled = hashes.join(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")), "id")
    chosen, counts = sample_per_label(texts.select(F.col(text_col).alias("text")), labelled, texts_per_label)
    if len(counts) < 2:
        return None
    texts = {x["text"]: x["label"] for x in chosen.toLocalIterator()}
    names = sorted(texts)
    trained = train_dictionaries([t for t in names if texts[t]], [t for t in names if not texts[t]])
    gains, toxic = Gains(*trained), np.array([texts[t] for t in names])
    sampled = Counter(texts.values())
    share = np.array([counts[t] / sampled[t] for t in toxic.tolist()])
    return *trained, calibrate(np.stack([gains.profile(t) for t in names]), toxic, share / share.mean())


@worker_cache
def _gains(*trained: bytes) -> Gains:
    """A worker's gains so far; kept between tasks."""
    return Gains(*trained)


def score_toxicity(docs: DataFrame, model: tuple | None, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; null texts score like empty ones.

    An existing column named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if shared.value is None:
            return pd.Series(np.zeros(len(texts)))
        *trained, (centre, scale, weights) = shared.value
        gains = _gains(*trained)
        x = (np.stack([gains.profile(t) for t in texts]) - centre) / scale
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[1:] + weights[0], -30, 30))))

    return docs.withColumn(score_col, score(text_col))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of four fifths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", held_out("doc_id", 5, 0).alias("held_out"))
    model = train_toxicity(docs.where("not held_out"), table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
