"""Byte-level BPE against the tiktoken library."""

import os
import random
from array import array
from hashlib import sha256

import pytest
import tiktoken

from orbitflow.llm import byte_pairs

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    # Made up for the test: random mixtures of letters, signs, spaces and rare code points.
    some = random.Random(3)
    letters = "aabbcdest  \n\t'séüß漢字12½!?　\x1c\x85\U0001d6a6\U00010ee7\U00011de1🙂"
    return ["".join(some.choice(letters) for _ in range(some.randrange(60))) for _ in range(3000)]


def test_ids_equal_the_library(library, ranks_path):
    with open(ranks_path, "rb") as file:
        pairs = byte_pairs.BytePairs(byte_pairs.read_ranks(file.read()))
    for text in [*odd_texts(), "", "a" * 30_000, "ab" * 9000 + "x", " " * 5000, "<|endoftext|>"]:
        ids = pairs.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert pairs.decode(ids) == text.encode()


def test_every_code_point_splits_as_in_the_library():
    single = {bytes([i]): i for i in range(256)}
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=single, special_tokens={})
        probe = "x" if kind == r"\p{L}" else "1"
        for point in [*range(1, 0xD800), *range(0xE000, 0x110000)]:
            text = probe + chr(point)
            split = byte_pairs.SPLIT_NEWER if byte_pairs.NEWER.search(text) else byte_pairs.SPLIT
            assert (split.findall(text) == [text]) == bool(known.encode_ordinary(chr(point))), hex(point)


def test_lowest_pair_is_the_leftmost_minimum():
    some = random.Random(5)
    ranks = [some.randrange(9) for _ in range(37)]
    pairs = byte_pairs.LowestPair(list(ranks))
    for _ in range(300):
        at, rank = some.randrange(37), some.choice([some.randrange(9), byte_pairs.NO_PAIR])
        pairs.put(at, rank)
        ranks[at] = rank
        lowest = min(ranks)
        assert pairs.leftmost() == (None if lowest == byte_pairs.NO_PAIR else ranks.index(lowest))


def test_tables_with_nulls_repeats_and_clashing_names(spark, library, ranks_path):
    rows = [(1, "The cat's  mat", "x"), (1, "The cat's  mat", "x"), (2, None, "y"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, IDS string")
    encoded = byte_pairs.encode_texts(docs, ranks_path)
    assert encoded.columns == ["doc_id", "IDS", "ids_"]
    found = {(r.doc_id, tuple(array("I", bytes(r.ids_)))) for r in encoded.collect()}
    assert found == {(1, tuple(library.encode_ordinary("The cat's  mat"))), (2, ()), (None, ())}
    decoded = byte_pairs.decode_ids(encoded, ranks_path, "ids_").collect()
    assert sorted(bytes(r.decoded).decode() for r in decoded) == ["", "", "The cat's  mat", "The cat's  mat"]
    digests = byte_pairs.text_digests(docs, ranks_path)
    assert digests.count() == 4
    empty = sha256(b"").hexdigest()
    row = digests.where("doc_id = 2").first()
    assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (0, empty, empty)
    assert byte_pairs.text_digests(docs.limit(0), ranks_path).count() == 0
