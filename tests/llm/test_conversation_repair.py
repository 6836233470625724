"""Conversation repair against a plain search over all edits."""

import functools
import random
from hashlib import sha256

import pytest

from orbitflow.llm import conversation_repair
from orbitflow.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, COST string"


def plain_repair(rows):
    """The row of one conversation, from every sequence of edits that makes sense."""
    rows = [(n, " " if role is None else role, " " if text is None else text) for n, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\r\v\f")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)

    @functools.cache
    def best(at, last, inserted=0):
        """(cost, audit, repaired turns) from here on, after a turn of role ``last``."""
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        wanted = "assistant" if last == "u" else "user"

        def edit(cost, initial, next_at, role, *turn, inserted=0):
            rest = best(next_at, role, inserted)
            found.append((cost + rest[0], initial + rest[1], turn + rest[2]))

        if at < len(rows):
            edit(4, "D", at + 1, last)
            if faults[at] in ("", "truncated"):
                more, (_, role, text) = 3 * (faults[at] == "truncated"), rows[at]
                if (last, role[:1]) in (("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                    edit(more, "K", at + 1, role[:1], f"{role}:{text}")
                edit(more + 3, "R", at + 1, wanted[0], f"{wanted}:{text}")
        if inserted < 2:  # a third in a row only repeats the first
            edit(3, "I", at, wanted[0], f"{wanted}:", inserted=inserted + 1)
        return min(found, default=(10**6, "", ()))

    cost, audit, turns = best(0, "")
    numbers = {n for n, _, _ in rows if n is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, sha256("\n".join(turns).encode()).hexdigest()


def made_up_conversations(some, many, longest):
    # Made up for the test: turns with roles, texts and numbers at random.
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and so", "", " \n", None, "Déjà vu.", "ok. ", "x" * 500 + "."]
    return {
        k: [
            (some.choice([None, *range(9)]) if k % 2 else at, some.choice(roles[: 4 + k % 5]), some.choice(texts[: 3 + k % 8]) if k % 3 else f"{at}.")
            for at in range(some.randrange(1, longest))
        ]
        for k in range(many)
    }


@pytest.mark.parametrize("piece", [256, 3])
def test_repairs_equal_the_plain_search(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece)
    conversations = made_up_conversations(random.Random(piece), 250, 12) | {900: made_up_conversations(random.Random(1), 4, 300)[3]}
    rows = [(k, *turn, "other") for k, turns in conversations.items() for turn in turns]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(conversations)
    for row in found:
        assert tuple(row)[1:] == plain_repair(conversations[row.conv_id]), conversations[row.conv_id]


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", ""), (None, 0, "user", "Hi.", "")], SCHEMA)
    named = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, named).collect()}
    kept = (0, 0, 0, 0, 0, 3, "KI", sha256(b"user:Hi.\nassistant:").hexdigest())
    assert found == {1: kept, None: kept, 2: (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())}
    assert repair_conversations(turns.limit(0)).count() == 0
