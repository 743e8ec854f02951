"""Repair of made-up conversations against a search over all edits."""

import hashlib
import random
from functools import lru_cache

import pytest

from meteoflow.llm import dialogue_repair, repair_grammar

SCHEMA = "conv_id long, turn long, role string, text string, id string, stretch string"


def cheapest(rows):
    """Least (cost, edits, repaired lines) of (role, text, fault) rows, trying every edit everywhere."""
    @lru_cache(None)
    def best(i, last, put_in):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        new = "assistant" if last == "u" else "user"
        if put_in < 3:
            cost, edits, lines = best(i, new[0], put_in + 1)
            found.append((cost + 3, "I" + edits, (new + ":", *lines)))
        if i < len(rows):
            role, text, fault = rows[i]
            cost, edits, lines = best(i + 1, last, 0)
            found.append((cost + 4, "D" + edits, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                cost, edits, lines = best(i + 1, new[0], 0)
                found.append((cost + 3 + more, "R" + edits, (f"{new}:{text}", *lines)))
                if role[:1] == new[0] or (role[:1] == "s" and not last):
                    cost, edits, lines = best(i + 1, role[0], 0)
                    found.append((cost + more, "K" + edits, (f"{role}:{text}", *lines)))
        return min(found, default=(10**9, "", ()))
    return best(0, "", 0)


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda v: (v[0] is not None, v[0] or 0, *v[1:]))
    seen, faulty = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faulty.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""))
        seen.add((role, text))
    turns = {t for t, *_ in rows} - {None}
    cost, edits, lines = cheapest(tuple(faulty))
    counts = [sum(f == fault for *_, f in faulty) for fault in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts, illegal, cost, edits), lines


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations with every fault, ties, repeated rows and nulls."""
    rng = random.Random(5)
    texts = ["Yes.", "No!", "cut off", " \n", None, "Why?", "é. \t", "end. "]
    return {
        conv: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", None, ""]), rng.choice(texts)) for _ in range(rng.randint(1, 14))]
        for conv in [None, *range(60)]}


@pytest.mark.parametrize("bits", [12, 1])
def test_repairs_are_the_cheapest(spark, conversations, bits, monkeypatch):
    monkeypatch.setattr(dialogue_repair, "STRETCH_BITS", bits)  # also with conversations cut into pairs of rows
    rows = [(conv, *row, "x", "y") for conv, own in conversations.items() for row in own]
    report, turns = dialogue_repair.repair(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r.sha256 for r in dialogue_repair.digests(turns).collect()}
    found = {r[0]: tuple(r)[1:] for r in report.collect()}
    repaired = {conv: [] for conv in conversations}
    for r in sorted(turns.collect(), key=lambda r: r.turn):
        assert r.turn == len(repaired[r.conv_id])
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
    for conv, own in conversations.items():
        want, lines = expected(own)
        assert found[conv] == want and repaired[conv] == list(lines)
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_conversations(spark):
    report, turns = dialogue_repair.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == dialogue_repair.digests(turns).count() == 0


def test_frequent_pairs_become_rules():
    rng = random.Random(2)
    sequences = [bytes(rng.choices(range(9), k=rng.choice([0, 1, 2, 9, 300]))) for _ in range(40)] + [bytes([3]) * 77]
    packed, rules = repair_grammar.re_pair(sequences)

    def expand(symbol):
        first = repair_grammar.FIRST_RULE
        return [symbol] if symbol < first else [s for part in rules[symbol - first] for s in expand(part)]

    assert [bytes(s for symbol in own for s in expand(symbol)) for own in packed] == sequences
    left = [pair for own in packed for pair in zip(own, own[1:]) if pair[0] != pair[1]]
    assert rules and len(left) == len(set(left))  # no pair is left twice


def test_ropes_compare_like_their_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choices("DK", k=100)) for _ in range(6)]
    ropes = []
    for _ in range(60):
        parts = rng.choices(texts, k=5)
        rope = parts[0]
        for part in parts[1:]:
            rope = repair_grammar.join(rope, part)
        if rng.random() < 0.5:  # the same text, joined the other way round
            rope = parts[-1]
            for part in parts[-2::-1]:
                rope = repair_grammar.join(part, rope)
        ropes.append(("".join(parts), rope))
    for a, x in ropes:
        assert repair_grammar.text_of(x) == a
        for b, y in ropes:
            assert repair_grammar.before(x, y) == (a < b)
