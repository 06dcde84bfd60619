"""Repairing the structure of conversations with the cheapest edits, and an audit of them.

A conversation has an optional system turn and then user and assistant turns by turns. Each turn is kept, given
another role or deleted, and empty turns are inserted where one is missing. An audit writes one letter per edit.

The cheapest audit for each state of the role pattern is found turn by turn. Audits share their beginnings as linked nodes,
so a turn adds a few nodes and no copies. Of equally cheap audits the alphabetically least stays: nodes know their ancestors at
distances of powers of two and a rolling hash, which find the longest common beginning in a few steps; equal hashes are verified.

Long conversations are cut into parts. Each part gives its cheapest audits from every state to every other,
and the parts' audits are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize

#: Turn numbers of one section of a conversation, and rows and characters that a part of a section holds at most, about.
SECTION, PART_ROWS, PART_SIZE = 4096, 10_000, 8 << 20

WHITE = " \t\n\v\f\r"
#: States of the role pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that the next user or assistant turn leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LEGAL = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1


class Audits:
    """Audits as linked nodes; node 0 is the empty one."""

    def __init__(self):
        self.letter, self.depth, self.hash, self.above = [""], [0], [0], [[]]
        self.same: dict[int, int] = {}

    def add(self, node: int, letter: str) -> int:
        """The audit `node` with one more letter."""
        above, step = [node], 0
        while step < len(self.above[above[-1]]):
            above.append(self.above[above[-1]][step])
            step += 1
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * 0x9E3779B1 + ord(letter)) % (2**61 - 1))
        self.above.append(above)
        return len(self.letter) - 1

    def spell(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letter[node])
            node = self.above[node][0]
        return "".join(reversed(out))

    def _lift(self, node: int, depth: int) -> int:
        while (extra := self.depth[node] - depth) > 0:
            node = self.above[node][extra.bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether audit `a` comes before `b` in the alphabet."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._lift(a, depth), self._lift(b, depth)
        if self.hash[x] == self.hash[y]:
            return self.depth[a] < self.depth[b] if self._equal(x, y) else self.spell(a) < self.spell(b)
        for step in range(len(self.above[x]) - 1, -1, -1):
            if step < len(self.above[x]) and self.hash[self.above[x][step]] != self.hash[self.above[y][step]]:
                x, y = self.above[x][step], self.above[y][step]
        # x and y are the first letters that differ, if what comes before them is equal
        return self.letter[x] < self.letter[y] if self._equal(self.above[x][0], self.above[y][0]) else self.spell(a) < self.spell(b)

    def _equal(self, x: int, y: int) -> bool:
        """Whether two nodes of equal depth spell the same; nodes found equal are merged, so that none is compared twice."""
        seen = []
        while (x := self._first(x)) != (y := self._first(y)):
            if self.letter[x] != self.letter[y]:
                return False
            seen.append((x, y))
            x, y = self.above[x][0], self.above[y][0]
        for x, y in seen:
            self.same[max(x, y)] = min(x, y)
        return True

    def _first(self, node: int) -> int:
        while node in self.same:
            node = self.same[node]
        return node


@lru_cache(maxsize=10_000)
def cheapest(turns: tuple[tuple[str, str | None], ...], start: int) -> dict[int, tuple[int, str]]:
    """The cheapest audit of `turns` (initial of the role, fault) from state `start` to each state it can end in, with its cost.

    Short conversations mostly have roles and faults that others had before, so results are kept for a while.
    """
    audits = Audits()

    def offer(best: dict[int, tuple[int, int]], state: int, cost: int, node: int, letter: str) -> bool:
        if state in best and cost > best[state][0]:
            return False
        new = audits.add(node, letter)
        if state in best and cost == best[state][0] and not audits.less(new, best[state][1]):
            return False
        best[state] = cost, new
        return True

    def insert(best: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        waiting = list(best)
        while waiting:
            state = waiting.pop(0)
            cost, node = best[state]
            if offer(best, NEXT[state], cost + INSERT, node, "I"):
                waiting.append(NEXT[state])
        return best

    best = insert({start: (0, 0)})
    for initial, fault in turns:
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + DELETE, node, "D")
            if fault not in ("blank", "duplicate"):
                extra, to = cost + TRUNCATED * (fault == "truncated"), LEGAL.get((state, initial))
                if to is not None:
                    offer(after, to, extra, node, "K")
                if to != NEXT[state]:
                    offer(after, NEXT[state], extra + REROLE, node, "R")
        best = insert(after)
    return {state: (cost, audits.spell(node)) for state, (cost, node) in best.items()}


def edited(turns: Iterable[tuple[str, str]], state: int, audit: str) -> list[tuple[str, str, str]]:
    """(edit, role, text) of each turn that an audit from `state` leaves or inserts; `turns` are (role, text)."""
    out, rest = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            state = LEGAL[state, role[:1]] if edit == "K" else NEXT[state]
            out.append((edit, role if edit == "K" else ROLE[state], text))
    return out


class Part:
    """Consecutive turns of one conversation with their faults."""

    def __init__(self, conv_id, section: int, part: int, opening: bool):
        self.key, self.opening, self.size = (conv_id, section, part), opening, 0
        self.turns: list[tuple[str, str]] = []
        self.faults: list[str | None] = []
        self.numbers: list[int] = []

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        said = text.rstrip(WHITE)
        self.faults.append("blank" if not said else "duplicate" if repeated else None if said[-1] in ".!?" else "truncated")
        self.turns.append((role, text))
        self.size += len(text)
        if turn is not None:
            self.numbers.append(turn)

    def row(self) -> dict:
        initials = [role[:1] for role, _ in self.turns]
        steps = tuple(zip(initials, self.faults, strict=True))
        audits = [(begin, end, *found) for begin in ([START] if self.opening else range(4)) for end, found in cheapest(steps, begin).items()]
        return dict(zip(("conv_id", "section", "part"), self.key, strict=True)) | {
            "first_turn": min(self.numbers, default=None), "last_turn": max(self.numbers, default=None), "numbers": len(set(self.numbers)),
            **{fault: self.faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "first_role": initials[0], "last_role": initials[-1],
            "audits": [dict(zip(("begin", "end", "cost", "audit"), a, strict=True)) for a in audits],
            "turns": [{"role": role, "text": text} for role, text in self.turns],
        }


_FACTS = "first_turn long, last_turn long, numbers long, blank long, duplicate long, truncated long, illegal long, first_role string, last_role string"


def _arrow(fields: dict[str, pa.DataType], rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(fields.items())))


def conversation_parts(turns: DataFrame) -> DataFrame:
    """One row per part of a conversation: its turns in order, its faults, and its cheapest audits between all states.

    Most conversations are one part. Equal turns in different sections are found beforehand.
    """
    spark, kind = turns.sparkSession, turns.schema["conv_id"].dataType
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    section = F.coalesce(F.floor(F.col("turn") / SECTION), F.lit(-(1 << 62))).cast("long")
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role").alias("role"), blank("text").alias("text"))
    rows = rows.withColumn("section", section)
    several = materialize(spark, rows.groupBy("conv_id").agg(F.min("section").alias("opening"), F.max("section").alias("last")).where("opening < last").drop("last"), "long-conversations")
    digest = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"), 256)
    said = rows.join(several, "conv_id").groupBy("conv_id", digest.alias("digest")).agg(F.min("section").alias("said"), F.max("section").alias("last"))
    said = materialize(spark, said.where("said < last").drop("last"), "repeated-turns")
    rows = rows.join(several, "conv_id", "left").withColumn("digest", F.when(F.col("opening").isNotNull(), digest)).join(said, ["conv_id", "digest"], "left")
    rows = rows.select("conv_id", "section", "turn", "role", "text", F.coalesce(F.col("section") == F.col("opening"), F.lit(True)).alias("opening"), F.coalesce(F.col("said") < F.col("section"), F.lit(False)).alias("again"))

    fields = None

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, ready, size = None, set(), [], 0
        for batch in batches:
            for conv_id, section, turn, role, text, opening, again in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                same = part is not None and part.key[:2] == (conv_id, section)
                if not same or len(part.turns) >= PART_ROWS or part.size >= PART_SIZE:
                    if part is not None:
                        ready.append(part.row())
                        size += part.size
                    if size >= PART_SIZE or len(ready) >= 1000:
                        yield _arrow(fields, ready)
                        ready, size = [], 0
                    part = Part(conv_id, section, part.key[2] + 1 if same else 0, opening and not same)
                    seen = seen if same else set()
                key = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}")
                part.add(turn, role, text, again or key in seen)
                seen.add(key)
        if part is not None:
            yield _arrow(fields, [*ready, part.row()])

    schema = f"conv_id {kind.simpleString()}, section long, part int, {_FACTS}, audits array<struct<begin: int, end: int, cost: long, audit: string>>, turns array<struct<role: string, text: string>>"
    long, text = pa.int64(), pa.string()
    fields = {
        "conv_id": _id_type(kind), "section": long, "part": pa.int32(), "first_turn": long, "last_turn": long, "numbers": long,
        "blank": long, "duplicate": long, "truncated": long, "illegal": long, "first_role": text, "last_role": text,
        "audits": pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", long), ("audit", text)])),
        "turns": pa.list_(pa.struct([("role", text), ("text", text)])),
    }
    sorted_rows = rows.repartition("conv_id", "section").sortWithinPartitions("conv_id", "section", F.asc_nulls_first("turn"), "role", "text")
    return materialize(spark, sorted_rows.mapInArrow(cut, schema), "conversation-parts")


def _id_type(kind) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.simpleString()]


def chain(parts: list[dict]) -> dict:
    """The report of a conversation from its parts in order, with the state and the audit that each part gets."""
    best = {START: (0, None)}
    for part in parts:
        after = {}
        for found in part["audits"]:
            if found["begin"] in best:
                cost, before = best[found["begin"]]
                cost, node = cost + found["cost"], (before, found["begin"], found["audit"])
                known = after.get(found["end"])
                if known is None or cost < known[0] or cost == known[0] and _before(node, known[1]):
                    after[found["end"]] = cost, node
        best = after
    ends = [best[state] for state in (START, ASSISTANT) if state in best]
    cost, node = min(ends, key=lambda e: e[0])
    for other, rival in ends:
        if other == cost and rival is not node and _before(rival, node):
            node = rival
    steps = []
    while node is not None:
        node, begin, audit = node
        steps.append((begin, audit))
    numbered = [p for p in parts if p["first_turn"] is not None]
    pairs = list(zip(parts, parts[1:]))
    distinct = sum(p["numbers"] for p in numbered) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    return {
        "conv_id": parts[0]["conv_id"],
        "gaps": numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - distinct if numbered else 0,
        **{name: sum(p[name] for p in parts) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(p["illegal"] for p in parts) + sum(a["last_role"] + b["first_role"] not in ("su", "ua", "au") for a, b in pairs),
        "cost": cost, "audit": "".join(a for _, a in reversed(steps)),
        "steps": [{"section": p["section"], "part": p["part"], "begin": b, "edits": a} for p, (b, a) in zip(parts, reversed(steps), strict=True)],
    }


def _before(a: tuple, b: tuple) -> bool:
    """Whether the first of two chains of audits comes before the other; they have as many parts each."""
    left, right = [], []
    while a is not b:
        left.append(a[2])
        right.append(b[2])
        a, b = a[0], b[0]
    return "".join(reversed(left)) < "".join(reversed(right))


def audited(parts: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, steps) of each conversation; `steps` tells each part's audit."""
    kind = parts.schema["conv_id"].dataType
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    step = pa.struct([("section", pa.int64()), ("part", pa.int32()), ("begin", pa.int32()), ("edits", pa.string())])
    fields = {"conv_id": _id_type(kind), **dict.fromkeys(names, pa.int64()), "audit": pa.string(), "steps": pa.list_(step)}

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            ready = []
            for row in batch.to_pylist():
                if waiting and waiting[0]["conv_id"] != row["conv_id"]:
                    ready.append(chain(waiting))
                    waiting = []
                waiting.append(row)
            if ready:
                yield _arrow(fields, ready)
        if waiting:
            yield _arrow(fields, [chain(waiting)])

    narrow = parts.drop("turns").repartition("conv_id").sortWithinPartitions("conv_id", "section", "part")
    schema = f"conv_id {kind.simpleString()}, {', '.join(f'{n} long' for n in names)}, audit string, steps array<struct<section: long, part: int, begin: int, edits: string>>"
    return materialize(parts.sparkSession, narrow.mapInArrow(join, schema), "conversation-audits")


def repaired_parts(parts: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, section, part, alone, turns): what the edits leave of each part, as (edit, role, text) in order.

    `alone` is true if the conversation has no other part.
    """
    kind = parts.schema["conv_id"].dataType
    turn = pa.struct([("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    fields = {"conv_id": _id_type(kind), "section": pa.int64(), "part": pa.int32(), "alone": pa.bool_(), "turns": pa.list_(turn)}

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500).to_pylist()
                for row in rows:
                    left = edited([(t["role"], t["text"]) for t in row["turns"]], row["begin"], row["edits"])
                    row["turns"] = [dict(zip(("edit", "role", "text"), t, strict=True)) for t in left]
                yield _arrow(fields, rows)

    steps = audits.select("conv_id", (F.size("steps") == 1).alias("alone"), F.inline("steps"))
    chosen = parts.select("conv_id", "section", "part", "turns").join(steps, ["conv_id", "section", "part"])
    return chosen.mapInArrow(edit, f"conv_id {kind.simpleString()}, section long, part int, alone boolean, turns array<struct<edit: string, role: string, text: string>>")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, section, part, place, edit, role, text): the repaired turns of all conversations.

    Within a conversation, section, part and place give their order. See `conversation_report` for the rules.
    """
    parts = conversation_parts(turns)
    return repaired_parts(parts, audited(parts)).select("conv_id", "section", "part", F.posexplode("turns").alias("place", "turn")).select("conv_id", "section", "part", "place", "turn.*")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of each conversation's turns as `role:text`, joined by line ends.

    Only conversations of several parts are shuffled. Their parts are hashed in order as they come, never held together.
    """
    kind = repaired.schema["conv_id"].dataType
    text = repaired.select("conv_id", "section", "part", "alone", F.size("turns").alias("n"), F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n").alias("text"))
    fields = {"conv_id": _id_type(kind), "repaired_sha256": pa.string()}

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, empty = None, hashlib.sha256(), True
        for batch in batches:
            ready = []
            for conv_id, text in zip(batch.column("conv_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if now is not None and conv_id != now:
                    ready.append({"conv_id": now, "repaired_sha256": state.hexdigest()})
                    state, empty = hashlib.sha256(), True
                now = conv_id
                if text is not None:
                    state.update((text if empty else "\n" + text).encode())
                    empty = False
            if ready:
                yield _arrow(fields, ready)
        if now is not None:
            yield _arrow(fields, [{"conv_id": now, "repaired_sha256": state.hexdigest()}])

    several = text.where("NOT alone").select("conv_id", "section", "part", F.when(F.col("n") > 0, F.col("text")).alias("text"))
    joined = several.repartition("conv_id").sortWithinPartitions("conv_id", "section", "part").select("conv_id", "text").mapInArrow(digest, f"conv_id {kind.simpleString()}, repaired_sha256 string")
    return text.where("alone").select("conv_id", F.sha2(F.col("text").cast("binary"), 256).alias("repaired_sha256")).unionByName(joined)


def conversation_report(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of each conversation in `turns`.

    `turns` needs conv_id, turn, role and text. Turns are taken by number, those without a number first; equal numbers go by
    role and text. A null role or text counts as one space. Rows without a conv_id are left out.

    A turn's first fault counts: blank, duplicate (role and text came before) or truncated (doesn't end in `.!?`).
    `gaps` are missing numbers, `illegal` pairs of neighbours that can't follow each other. The audit holds a letter for each
    edit: K keeps a turn, R (2) makes it the user's or assistant's, D (3) deletes it, I (2) inserts an empty one. Blank and
    duplicate turns must go, and truncated ones that stay cost 1. Of the cheapest audits it is the alphabetically least.
    """
    parts = conversation_parts(turns)
    audits = audited(parts)
    digests = conversation_digests(materialize(turns.sparkSession, repaired_parts(parts, audits), "repaired-conversations"))
    return audits.drop("steps").join(digests, "conv_id")
