"""Spelling variants against a comparison of all pairs of words."""

import itertools
import random
import re
from collections import Counter

import pytest

from orbitflow.llm import spelling_variants
from orbitflow.llm.spelling_variants import Acceptor, group_spellings


def one_edit_apart(one, other):
    one, other = sorted((one, other), key=len)
    if one == other or len(other) - len(one) > 1:
        return False
    at = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), len(one))
    return one[at + (len(one) == len(other)) :] == other[at + 1 :]


def plain_groups(texts, least_letters=7, least_count=2, times=10):
    """All columns but the word, by comparing every two words."""
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= times * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def made_up_texts():
    # Made up for the test: words of few letters, so that many are alike, with slips.
    some = random.Random(4)
    words = ["".join(some.choice("abÉéß") for _ in range(some.randrange(6, 10))) for _ in range(150)]
    texts = [" ".join(some.choices(words, [1 / (k + 1) ** 2 for k in range(150)], k=300)) for _ in range(12)]
    chain = ["Handlung"] * 300 + ["handlungs"] * 30 + ["hamdlungs"] * 3
    return [*texts, *texts[:2], " ".join(chain), "x÷y a×bcdefg a×bcdefg", "", None, "  \n", "q" * 3000, "q" * 3000 + " " + "q" * 3001, "q" * 3001]


def test_composition_finds_every_pair_once():
    some = random.Random(2)
    for _ in range(500):
        words = list({"".join(some.choice("abc") for _ in range(some.randrange(6))) for _ in range(some.randrange(40))})
        found = sorted(tuple(sorted(pair)) for pair in Acceptor(words).one_edit())
        assert found == [p for p in itertools.combinations(sorted(words), 2) if one_edit_apart(*p)]


def test_acceptor_is_minimal():
    # Both words end alike, so all but the first letter is shared.
    assert len(Acceptor(["xhalf", "yhalf"]).arcs) == 6


@pytest.mark.parametrize("largest", [30_000, 3])
def test_groups_equal_the_comparison_of_all_words(spark, monkeypatch, largest):
    monkeypatch.setattr(spelling_variants, "LARGEST_GROUP", largest)  # 3: words are told apart by many letters
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    found = {r.word: tuple(r)[1:] for r in group_spellings(docs).collect()}
    assert found == plain_groups(texts)
    assert found["hamdlungs"][:2] == ("handlungs", "handlung")


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0
