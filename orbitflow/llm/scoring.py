"""Language-model scores: how many bits a text takes per byte.

The model predicts a text bit by bit. Common words are binary codes whose bits are
mixed from several predictors that know the words before (``word_bits``). A word
without a code takes the code for other words, and then its own chance among
these: by its count in the corpus, or by its spelling, which is mixed bit by bit
as well (``spelling``) and covers every word, also those with a code and those
never seen before.

Words that occur once have no code. So the model learns where new words are likely,
also from a small corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitflow.llm import word_bits
from orbitflow.llm.common import ARRAYS, array_row, array_sums, fold, small_batches, stored
from orbitflow.llm.spelling import Mixer, add_counts, decisions, empty_counts, empty_followed
from orbitflow.llm.word_bits import WordCode, WordMixer, contexts

# The most frequent words have codes, which go to every task; the others are joined.
COMMON_WORDS = 200_000
# About how many distinct words a task learns the spelling's mixing weights from.
LEARNING_WORDS = 100_000
# About how many tokens a task counts before it passes its tables on. They have a
# fixed size, so short tasks would shuffle more than they read.
COUNTED_TOKENS = 5_000_000
# Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 300_000
PARTS = 64
# Texts that are taken apart at once.
TEXTS = 300
# A spelling that adds less than this share to a coded word's chance is left out.
LEAST_SHARE = 1e-2


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, then the end, an empty word."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), b""]


def word_keys(words: list[bytes]) -> np.ndarray:
    """The 64-bit hashes that stand for words, as Spark's xxhash64 has them."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(42)), np.uint64, len(words)).view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count``, its occurrences where ``learn`` holds, for every
    word of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned: Counter[bytes] = Counter()
        others: set[bytes] = set()

        def rows() -> Iterator[pa.RecordBatch]:
            for found in (learned, dict.fromkeys(others, 0)):
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "count"])
            learned.clear()
            others.clear()

        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                (learned if learn else others).update(tokens(text.as_py()))
                if len(learned) + len(others) > HELD_WORDS:
                    yield from rows()
        yield from rows()

    return docs.select("text", "learn").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def evenly(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` in at most ``tasks`` partitions that each join as many of the present
    ones. ``coalesce`` alone can join two in some tasks and leave one in others."""
    present = max(1, rows.rdd.getNumPartitions())
    joined = -(-present // tasks)
    return rows.coalesce(-(-present // joined))


def fit_spelling(words: DataFrame, known: int) -> Mixer:
    """The spelling model of all ``known`` words that were learned, each word
    counting once. Its tables have a fixed size; tasks fill them in parallel.
    Mixing weights are the mean of those that groups of words lead to; every word
    is in a group, and is predicted there without its own counts."""
    learned = words.where("count > 0 AND length(word) > 0").select("word")
    number = max(1, round(known / LEARNING_WORDS))
    groups = learned.repartition(number, "word").sortWithinPartitions("word")
    passes = min(5, max(1, LEARNING_WORDS * number // max(1, known)))
    tasks = max(16, known // 500_000)
    mixer = Mixer()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = empty_counts()
        for batch in small_batches(batches):
            add_counts(counts, decisions(batch.column(0).to_pylist()))
        for part, values in enumerate(np.array_split(counts.ravel(), PARTS)):
            if values.any():
                yield array_row(part, values)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [word for batch in batches for word in batch.column(0).to_pylist()]
        if found:
            mixer.learn(found, passes=passes)
            yield pa.RecordBatch.from_arrays([pa.array([len(found)]), pa.array([mixer.weights.ravel()], pa.list_(pa.float64()))], ["words", "weights"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        followed = empty_followed()
        for batch in small_batches(batches):
            mixer.add_followed(followed, decisions(batch.column(0).to_pylist()))
        yield array_row(0, followed.ravel())

    def whole(sums: dict[int, np.ndarray]) -> np.ndarray:
        parts = np.array_split(empty_counts().ravel(), PARTS)
        return np.concatenate([sums.get(k, part) for k, part in enumerate(parts)]).reshape(empty_counts().shape)

    counts = whole(array_sums(evenly(learned, tasks).mapInArrow(fill, ARRAYS)))
    mixer.settle(counts, learning=True)
    if rows := sorted(groups.mapInArrow(learn, "words long, weights array<double>").collect()):
        mixer.weights = np.average([r.weights for r in rows], axis=0, weights=[r.words for r in rows]).reshape(mixer.weights.shape)
    sums = array_sums(evenly(learned, tasks).mapInArrow(follow, ARRAYS))
    mixer.followed = sums.get(0, empty_followed().ravel()).reshape(empty_followed().shape)
    mixer.settle(counts)
    return mixer


def as_ids(texts: list[list[bytes]], names: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the words of some texts, and each text's number of words.
    A word without a number gets the next one, that of all others."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.fromiter(map(names.get, chain.from_iterable(texts), repeat(len(names))), np.int64, int(sizes.sum())), sizes


def fit_words(texts: DataFrame, common: list[bytes], code: WordCode, tokens_learned: int) -> WordMixer:
    """The model of coded words in the column ``text``. Tasks fill its tables in
    parallel. All texts then set the mixing weights: each word is predicted from
    all counts but its own."""
    tasks = max(16, tokens_learned // COUNTED_TOKENS)
    mixer = WordMixer(code)

    def numbered(batch: pa.RecordBatch, names: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = as_ids([tokens(text.as_py()) for text in batch.column(0)], names)
        return ids, contexts(ids, sizes)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, names = word_bits.empty_counts(), {word: k for k, word in enumerate(common)}
        for batch in small_batches(batches, TEXTS):
            word_bits.add_counts(counts, code, *numbered(batch, names))
        for part, values in enumerate(np.array_split(counts.ravel(), PARTS)):
            if values.any():
                yield array_row(part, values)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        followed, names, seen = word_bits.empty_followed(), {word: k for k, word in enumerate(common)}, 0
        for batch in small_batches(batches, TEXTS):
            ids, known = numbered(batch, names)
            mixer.learn(followed, ids, known)
            seen += len(ids)
        if seen:
            sums = np.concatenate([[seen], seen * mixer.weights.ravel(), followed.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([sums], pa.list_(pa.float64()))], ["sums"])

    sums = array_sums(evenly(texts, tasks).mapInArrow(fill, ARRAYS))
    empty = word_bits.empty_counts()
    parts = [sums.get(k, part) for k, part in enumerate(np.array_split(empty.ravel(), PARTS))]
    counts = np.concatenate(parts, dtype=np.float32, casting="unsafe").reshape(empty.shape)
    del sums, parts
    mixer.settle(counts, learning=True)
    # Which texts a task learns from decides its weights, unlike the counts above.
    places = texts.coalesce(tasks).mapInArrow(learn, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum"))
    if learned := [row.sum for row in places.orderBy("pos").collect()]:
        seen, weights, followed = np.split(np.array(learned), [1, 1 + mixer.weights.size])
        mixer.weights = (weights / seen).reshape(mixer.weights.shape).astype(np.float32)
        mixer.refine(followed.reshape(word_bits.empty_followed().shape))
    mixer.settle(counts)
    return mixer


def score_texts(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Scores every whole text of ``docs (doc_id, text)``.

    The model learns from all rows but those of fold ``held_out``. Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (of
    words that were learned), ``train_tokens``, ``base_score`` (log10 of the
    text's probability by single-word counts plus one), ``score`` (by this
    model) and ``bits_per_byte``. A null text is an empty one: its end alone.
    Repeated rows have a result each.
    """
    learn = fold("doc_id", folds) != held_out
    words = stored(count_words(docs.select("text", learn.alias("learn"))), "words")
    n, known, once = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.expr("count_if(count > 0)"), F.expr("count_if(count = 1)")).first()
    coded = words.where("count > 1").orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toArrow()
    common, counts = coded["word"].to_pylist(), coded["count"].to_numpy()
    others = int(n - counts.sum())
    mixer = fit_words(docs.where(learn).select("text"), common, WordCode([*counts.tolist(), others + 1]), n)
    spelling = fit_spelling(words, known)
    unseen = (once + 1) / (others + 2)
    by_spelling = [np.log(unseen) + spelling.log_probability(common[at : at + 2000]) for at in range(0, len(common), 2000)]
    spelled = np.append(np.concatenate([np.zeros(0), *by_spelling]), -np.inf)
    matters = np.append(np.exp(spelled[:-1]) * (others + 1) > LEAST_SHARE * counts, False)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The chance of each word without a code, among all of these."""
        coded_words = set(common)
        for batch in batches:
            rare = [k for k, word in enumerate(batch.column(0).to_pylist()) if word not in coded_words]
            batch = batch.take(pa.array(rare, pa.int64()))
            found, count = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            by_count = np.log(np.maximum((1 - unseen) * count / max(others, 1), 1e-300))
            chance = np.logaddexp(by_count, np.log(unseen) + spelling.log_probability(found))
            yield pa.RecordBatch.from_arrays([pa.array(word_keys(found)), batch.column(1), pa.array(chance)], ["key", "count", "chance"])

    rated = stored(words.mapInArrow(rate, "key long, count long, chance double"), "rated-words")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each document, and one for each of its words without
        a code."""
        names, base = {word: k for k, word in enumerate(common)}, np.append(np.log10(counts + 1.0), 0)
        for batch in small_batches(batches, TEXTS):
            found = [tokens(text.as_py()) for text in batch.column(2)]
            ids, sizes = as_ids(found, names)
            row, known_before = np.repeat(np.arange(len(found)), sizes), contexts(ids, sizes)
            chance, at = mixer.log_probability(ids, known_before), np.flatnonzero(matters[ids])
            as_other = mixer.log_probability(np.full(len(at), len(names)), known_before[:, at])
            chance[at] = np.logaddexp(chance[at], as_other + spelled[ids[at]])
            words, without = list(chain.from_iterable(found)), np.flatnonzero(ids == len(names)).tolist()
            rare = Counter(zip(row[without].tolist(), map(words.__getitem__, without), strict=True))
            rare_row = np.fromiter((k for k, _ in rare), np.int64, len(rare))
            sums = [
                np.bincount(row, base[ids], len(found)),
                np.bincount(row, ids < len(names), len(found)),
                sizes,
                [len(b" ".join(text)) + 1 for text in found],
                np.bincount(row, chance, len(found)),
            ]
            number = batch.column(0)
            # A document's own row joins with no word: it has no times.
            columns = [
                pa.concat_arrays([number, number.take(pa.array(rare_row))]),
                pa.concat_arrays([batch.column(1), pa.nulls(len(rare), pa.int64())]),
                pa.array(np.concatenate([number.to_numpy(), word_keys([word for _, word in rare])])),
                pa.array(np.concatenate([np.zeros(len(found), np.int64), np.fromiter(rare.values(), np.int64, len(rare))])),
                pa.array([*np.stack(sums, axis=1).astype(float), *repeat(None, len(rare))], pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "key", "times", "sums"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    measured = numbered.mapInArrow(measure, "row long, doc_id long, key long, times long, sums array<double>").join(rated, "key", "left")
    times = F.col("times").cast("double")
    of_word = [times * F.log10(F.col("count") + 1), F.when(F.col("count") > 0, times).otherwise(0.0), F.lit(0.0), F.lit(0.0), times * F.col("chance")]
    names = ["base", "n_known", "n_tokens", "bytes", "chance"]
    sums = measured.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        *[F.sum(F.when(times > 0, of).otherwise(F.col("sums")[k])).alias(name) for k, (name, of) in enumerate(zip(names, of_word, strict=True))],
    )
    return sums.withColumn("score", F.col("chance") / float(np.log(10))).select(
        "doc_id",
        (fold("doc_id", folds) == held_out).alias("held_out"),
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(int(n)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(n + known + 1))).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )
