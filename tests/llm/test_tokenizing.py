import os
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratewright.llm.tokenizing import Vocabulary

PIECES = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000aé'sà9.,日🙂",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXT = st.lists(st.sampled_from(PIECES), max_size=25).map("".join)
TEXTS = st.lists(TEXT, min_size=1, max_size=9)


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(["not wanted", *texts])[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    assert encode_texts(vocabulary, texts) == list(map(plain_ids, texts))


def test_normalizing_tokenizer_uses_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  WORDS\nand more", ""]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encode_texts(Vocabulary.load(path, end_id=7), texts) == expected
