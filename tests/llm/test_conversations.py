"""All conversations here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from vitrine.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def plain_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest_by_trial(turns, longest):
    """Every audit with at most `longest` insertions in a row, by cost and alphabet: (cost, audit, repaired turns)."""
    best = None
    gaps = ["I" * n for n in range(longest + 1)]
    faults = plain_faults(turns)
    for edits in itertools.product("DKR", repeat=len(turns)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults, strict=True)):
            continue
        for inserts in itertools.product(gaps, repeat=len(turns) + 1):
            audit = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:], strict=True))
            cost = 3 * edits.count("D") + 2 * edits.count("R") + 2 * sum(map(len, inserts)) + sum(e != "D" and f == "truncated" for e, f in zip(edits, faults, strict=True))
            if best and (cost, audit) >= best[:2]:
                continue
            free = audit.count("I") + audit.count("R")
            for roles in itertools.product(("user", "assistant"), repeat=free):
                chosen, rest, out = iter(roles), iter(turns), []
                for edit in audit:
                    role, text = ("", "") if edit == "I" else next(rest)
                    if edit != "D":
                        out.append((role if edit == "K" else next(chosen), text))
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                    best = cost, audit, out
                    break
    return best


def plain_report(rows, longest=2):
    out = {}
    for conv_id in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, role or (" " if role is None else ""), " " if text is None else text) for c, t, role, text, _ in rows if c == conv_id))
        turns, numbers = [(r[2], r[3]) for r in own], [r[1] for r in own if r[0]]
        faults = plain_faults(turns)
        cost, audit, left = cheapest_by_trial(turns, longest)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        out[conv_id] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
    return out


def invented(seed, count):
    rng, rows = random.Random(seed), []
    for conv_id in range(count):
        for turn in range(rng.randint(1, 4)):
            role = rng.choice(["user", "assistant", "system", None, "", "User", ["user", "assistant"][turn % 2], ["user", "assistant"][turn % 2]])
            rows.append((conv_id, rng.choice([turn, turn, 3 * turn, None]), role, rng.choice(["Yes.", "No!", "So", "Why? ", "", " \n", None, f"{turn}."]), "own"))
    return rows


@pytest.mark.parametrize(("section", "size"), [(4096, 10_000), (2, 10_000), (4096, 2)])
def test_reports_match_trying_all_edits(spark, monkeypatch, section, size):
    monkeypatch.setattr(conversations, "SECTION", section)
    monkeypatch.setattr(conversations, "PART_ROWS", size)
    rows = invented(section + size, 60)
    found = conversations.conversation_report(spark.createDataFrame([*rows, (None, 1, "user", "Hi.", "own")], SCHEMA).repartition(4))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_report(rows)


def test_parts_agree_with_whole_conversations(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i % 3, i // 3, rng.choice(["user", "assistant"]), rng.choice(["Yes.", "No", "", f"{i}.", f"{i}!"]), "own") for i in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(map(tuple, conversations.conversation_report(table).collect()))
    monkeypatch.setattr(conversations, "SECTION", 90)
    monkeypatch.setattr(conversations, "PART_ROWS", 37)
    assert sorted(map(tuple, conversations.conversation_report(table).collect())) == whole
    assert conversations.repaired_turns(table).where("edit = 'I' AND text <> ''").count() == 0


def test_equal_hashes_are_verified(monkeypatch):
    rng = random.Random(2)
    audits, texts = conversations.Audits(), [""]
    for _ in range(400):
        node, letter = rng.randrange(len(texts)), rng.choice("DIKR")
        audits.add(node, letter)
        texts.append(texts[node] + letter)
    for hashes in (audits.hash, [h % 3 for h in audits.hash]):
        audits.hash, audits.same = hashes, {}
        pairs = [(rng.randrange(401), rng.randrange(401)) for _ in range(5000)]
        assert all(audits.less(a, b) == (texts[a] < texts[b]) for a, b in pairs)


def test_no_rows_and_a_very_long_turn(spark):
    table = spark.createDataFrame([(1, 0, "user", "x" * 3_000_000, ""), (1, 1, "assistant", "Yes.", "")], SCHEMA)
    assert [(r.cost, r.audit) for r in conversations.conversation_report(table).collect()] == [(1, "KK")]
    assert conversations.conversation_report(table.limit(0)).count() == 0
