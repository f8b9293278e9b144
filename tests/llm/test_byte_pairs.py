"""Byte-level BPE against the tiktoken library on made-up texts."""

import os
import random

import pytest
import tiktoken

from tabcycle.llm.byte_pairs import RANKS_FILE, SPLIT_PATTERN, Codec, decode, encode, parse_ranks, token_digests

TEXTS = [
    None, "", " ", "a", "Hello, world! It's 2024.", "don't  stop\n\n now \t", "<|endoftext|> is text", "naïve Zürich señor 東京 🎉🎉",
    "&&&***%%%" * 40, "aaaaaaaaaaaaaaaaaaaaaaaaaa" * 100, "x" * 1500 + " end", "word " * 3000, "   x\r\n",
]


@pytest.fixture(scope="module")
def tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return parse_ranks(file.read())


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_same_ids_as_the_library(tokens, library):
    rnd = random.Random(3)
    letters = "abcdefghij éüß.,'0123\n"
    texts = TEXTS + ["".join(rnd.choices(letters, k=rnd.randint(1, 300))) for _ in range(400)]
    codec = Codec(tokens)
    ids, cuts = codec.encode(texts)
    for text, a, b in zip(texts, cuts, cuts[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text or "")
        assert codec.decode(ids[a:b])[0].tobytes() == (text or "").encode()


def test_merge_order_with_odd_ranks():
    """A later merge can have a lower rank than the one that made it possible."""
    tokens = [b"a", b"b", b"c", b"d", b"bc", b"abc", b"ab", b"cd", b"abcd", b"aa", b"aab"]
    codec = Codec(tokens, r"\w+")
    library = tiktoken.Encoding("odd", pat_str=r"\w+", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rnd = random.Random(9)
    for _ in range(300):
        text = "".join(rnd.choices("abcd", k=rnd.randint(1, 12)))
        assert codec.encode([text])[0].tolist() == library.encode_ordinary(text)
        assert codec._long(text.encode()).tolist() == library.encode_ordinary(text)


def test_tables(spark, documents, stored, library):
    df = documents(list(enumerate(TEXTS)))
    for r in decode(encode(df)).collect():
        assert r.token_ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    assert encode(documents([])).count() == 0
    assert token_digests(spark, stored(documents=df)).count() == len(TEXTS)
