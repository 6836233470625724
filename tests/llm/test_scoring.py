"""Text scores: the mixed predictions against a plain one, bit by bit."""

import pickle
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from orbitflow.llm import scoring, spelling, word_bits

COUNTS = [40, 20, 9, 5, 5, 3, 2, 1]


def code_of(code, word):
    """The nodes and bits of a word's code."""
    return [divmod(int(step), 2) for step in code.steps[: code.sizes[word], word]]


def known_before(ids, at):
    """What each predictor knows before the word at a place of a text."""
    markers = [k for k in ids[:at] if k < word_bits.MARKERS]
    return [(), tuple(ids[max(0, at - 1) : at]), tuple(ids[max(0, at - 2) : at]), tuple(markers[-1:]), tuple(markers[-2:])]


def test_codes_are_complete_and_short_for_frequent_words():
    code = word_bits.WordCode(COUNTS)
    assert sum(0.5 ** code.sizes) == 1 and (np.diff(code.sizes) >= 0).all()
    assert len({tuple(code_of(code, w)) for w in range(len(COUNTS))}) == len(COUNTS)
    assert word_bits.WordCode([1]).sizes.tolist() == [0]
    copy = pickle.loads(pickle.dumps(code))
    assert (copy.steps == code.steps).all() and (copy.sizes == code.sizes).all()


def test_word_chances_match_a_plain_recount(monkeypatch):
    monkeypatch.setattr(word_bits, "MARKERS", 3)
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, len(COUNTS), n).tolist() for n in (1, 2, 30, 60)]
    code, seen = word_bits.WordCode(COUNTS), Counter()
    for ids in texts:
        for at, word in enumerate(ids):
            for node, bit in code_of(code, word):
                seen.update((k, c, node, bit) for k, c in enumerate(known_before(ids, at)))
    ids, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    counts, mixer = word_bits.empty_counts(), word_bits.WordMixer(code)
    word_bits.add_counts(counts, code, ids, word_bits.contexts(ids, sizes))
    mixer.settle(counts)
    mixer.weights = rng.random(mixer.weights.shape).astype(np.float32)
    expected = []
    for text in texts:
        for at, word in enumerate(text):
            total = 0.0
            for depth, (node, bit) in enumerate(code_of(code, word)):
                votes = [np.log((seen[k, c, node, 1] + 0.3) / (seen[k, c, node, 0] + 0.3)) for k, c in enumerate(known_before(text, at))]
                total -= np.log1p(np.exp((1 - 2 * bit) * np.dot(mixer.weights[depth], votes)))
            expected.append(total)
    assert mixer.log_probability(ids, word_bits.contexts(ids, sizes)) == pytest.approx(expected, rel=1e-4)


def test_chances_of_all_words_add_up_to_one():
    rng = np.random.default_rng(4)
    code = word_bits.WordCode(COUNTS)
    ids, mixer, followed = rng.integers(0, len(COUNTS), 500), word_bits.WordMixer(code), word_bits.empty_followed()
    known = word_bits.contexts(ids, np.array([500]))
    counts = word_bits.empty_counts()
    word_bits.add_counts(counts, code, ids, known)
    mixer.settle(counts)
    mixer.learn(followed, ids, known)
    mixer.refine(followed)
    chances = [np.exp(mixer.log_probability(np.full(500, w), known)) for w in range(len(COUNTS))]
    assert np.sum(chances, axis=0) == pytest.approx(np.ones(500), rel=1e-4)


def test_word_order_matters(spark):
    held_out = [k for k in range(200) if zlib.crc32(str(k).encode()) % 7 == 2][:2]
    # Made up for the test: words that always follow each other.
    cycle = [f"w{k}" for k in range(12)]
    texts = {k: " ".join((cycle[k % 12 :] + cycle[: k % 12]) * 5) for k in range(200)}
    texts[held_out[0]], texts[held_out[1]] = " ".join(cycle), " ".join(cycle[::-1])
    rows = {r.doc_id: r for r in scoring.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    ordered, mixed = (rows[k] for k in held_out)
    assert ordered.base_score == pytest.approx(mixed.base_score)
    assert ordered.score > mixed.score + 3 and ordered.score > ordered.base_score


def test_tasks_that_fill_tables_get_equal_shares(spark):
    sizes = lambda rows: [len(x) for x in rows.rdd.glom().collect()]
    assert sizes(scoring.evenly(spark.range(0, 32, 1, 32), 23)) == [2] * 16
    assert sizes(scoring.evenly(spark.range(0, 8, 1, 8), 16)) == [1] * 8
    assert sum(sizes(scoring.evenly(spark.range(0), 16))) == 0


def test_every_text_sets_the_mixing_weights(spark):
    common, code = [b"", b"a", b"b"], word_bits.WordCode([50, 50, 50, 51])
    for text in ("a b c", "b b a", "c a"):
        mixer = scoring.fit_words(spark.createDataFrame([(text,)] * 50, "text string"), common, code, 200)
        assert (mixer.weights != 0.25).any() and mixer.shifts.any()


def test_learning_leaves_a_decision_out_of_its_own_odds():
    code = word_bits.WordCode([3, 1])
    ids = np.array([0, 0, 0, 1])
    known, counts, mixer = word_bits.contexts(ids, np.ones(4, np.int64)), word_bits.empty_counts(), word_bits.WordMixer(code)
    word_bits.add_counts(counts, code, ids, known)
    mixer.settle(counts, learning=True)
    (level,) = word_bits.levels(code, ids, known)
    votes, _ = mixer._mixed(level)
    ones = int(level.bit.sum())
    others = [(ones - b + 0.3) / (4 - ones - (1 - b) + 0.3) for b in level.bit]
    assert votes[0] == pytest.approx(np.log(others), rel=1e-4)


def test_learning_spellings_holds_few_decisions_at_once():
    words = [b"word%07d" % k for k in range(10_000)]
    mixer, counts = spelling.Mixer(), spelling.empty_counts()
    for at in range(0, len(words), 1000):
        spelling.add_counts(counts, spelling.decisions(words[at : at + 1000]))
    mixer.settle(counts, learning=True)
    tracemalloc.start()
    mixer.learn(words, passes=2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 10e6 and (mixer.weights != 0.2).any()
