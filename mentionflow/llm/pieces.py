"""Codes of text pieces, made once for each distinct piece and reused for every occurrence.

Texts repeat their words far more often than they introduce new ones. An encoder that treats
pieces one by one therefore only has to see the distinct pieces of a task; a text's ids are
then the joined codes of its pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_blocks(texts: Iterable[str], block_chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in blocks of about so many characters, which bounds the memory for their pieces."""
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text)
        if chars >= block_chars:
            yield block
            block, chars = [], 0
    if block:
        yield block


class PieceCodes:
    """Maps pieces to their token ids, kept as little-endian unsigned 32-bit integers.

    ``encode`` gets a list of distinct new pieces and returns a code for each. At most about
    ``limit`` codes stay in memory; when they are exceeded, only those that the texts at hand need
    are kept: frequent pieces are among them and need not be encoded again.
    """

    def __init__(self, encode: Callable[[list], Sequence[bytes]], limit: int = 300_000):
        self.encode, self.limit, self.codes = encode, limit, {}

    def learn(self, pieces: set) -> None:
        """Encode those of ``pieces`` that have no code yet, all in one call."""
        if len(self.codes) > self.limit:
            self.codes = {p: self.codes[p] for p in pieces if p in self.codes}
        if new := list(pieces.difference(self.codes)):
            self.codes.update(zip(new, self.encode(new)))

    def join(self, pieces: Sequence) -> bytes:
        """The ids of ``pieces``, one after the other."""
        return b"".join(map(self.codes.__getitem__, pieces))

    def texts(self, pieces_of: Callable, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for block in text_blocks(texts):
            pieces = [pieces_of(text) for text in block]
            self.learn(set().union(*pieces))
            yield from map(self.join, pieces)

    def spaced(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Like :meth:`texts` with the words between white space as pieces; only distinct words become Python strings."""
        for block in text_blocks(texts):
            words = pc.utf8_split_whitespace(pa.array(block, pa.string()))
            coded = words.flatten().dictionary_encode()
            distinct, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            self.learn({*distinct} - {""})  # white space at either end of a text leaves an empty word
            codes = [self.codes[word] if word else b"" for word in distinct]
            sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
            starts, counts = (np.cumsum(sizes) - sizes)[places], sizes[places]
            ends = np.concatenate([[0], np.cumsum(counts)])
            ids = np.frombuffer(b"".join(codes), "<u4")[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], counts)].tobytes()
            cuts = (4 * ends[words.offsets.to_numpy()]).tolist()
            yield from (ids[a:b] for a, b in zip(cuts, cuts[1:]))
