"""Codes of text pieces that are kept from text to text."""

import os

import numpy as np
from tokenizers import Tokenizer

from mentionflow.llm import token_planes
from mentionflow.llm.pieces import PieceCodes


def test_frequent_pieces_are_encoded_once_however_many_others_come():
    seen = []
    codes = PieceCodes(lambda new: seen.extend(new) or [len(x).to_bytes(4, "little") for x in new], limit=10)
    texts = [f"often  {' '.join(f'{i}-{k}' for k in range(9))}" for i in range(5)]
    for text in texts:
        assert list(codes.spaced([text, ""])) == list(codes.texts(str.split, [text, ""]))
    assert seen.count("often") == 1 and len(seen) == 46 and len(codes.codes) < 30


def test_words_before_several_marks_equal_the_library():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        encode = token_planes._encoder(f.read(), True)
    texts = ["Word&&& word.,, it's it' 's end!?\n", "Straße** İx. İ. 日本。 x\x1cy a.b $$$ 12.5%", "", "   "]
    known = Tokenizer.from_file(file)
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == [known.encode(t, add_special_tokens=False).ids for t in texts]
