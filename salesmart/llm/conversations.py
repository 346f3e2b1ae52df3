"""Repairing the structure of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then one or more pairs of a user's and an assistant's
turn. Each turn can be kept, given another role or deleted, and empty turns can be inserted. Among equally cheap ways
the one whose audit, the edits' initials in order, comes first in the alphabet is taken.

A conversation's turns stream through one task in order. Of a long one the task holds a letter per turn, as its audit
does, but never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.session import stored

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a kept turn leads to, by the state before it and its role's initial.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state that an inserted or re-roled turn leads to, by the state before it.
MADE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What it costs to end a conversation in each state, by inserting the turns that are missing.
CLOSING = (0, 4, 2, 0)
DELETE, INSERT, REROLE = 3, 2, 2
#: Turns whose edits are ranked at a time.
STRETCH = 1024
#: Audits of conversations up to this length are remembered.
SHORT = 32

WHITE = " \t\n\x0b\x0c\r"
RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

Arc = tuple[str, int, int, int]  # initial of the edit, turns it uses up, state it leads to, cost


def edits(letter: str, state: int) -> Iterator[Arc]:
    """The edits open to a turn. Its letter is its role's initial, a capital if it is truncated, or - if it must go."""
    yield "D", 1, state, DELETE
    yield "I", 0, MADE[state], INSERT
    if letter != "-":
        extra = int(letter.isupper())
        if (state, letter.lower()) in KEPT:
            yield "K", 1, KEPT[state, letter.lower()], extra
        yield "R", 1, MADE[state], REROLE + extra


def costs_to_go(letters: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """For each turn and state before it, the cost from there on; ``after`` gives it for the end of the letters."""
    layers = [after]
    for letter in reversed(letters):
        costs = [min(cost + after[to] for _, used, to, cost in edits(letter, state) if used) for state in range(4)]
        # An insertion leads to another state before the same turn. More than two in a row never pay.
        for _ in range(2):
            costs = [min(cost, INSERT + costs[MADE[state]]) for state, cost in enumerate(costs)]
        after = tuple(costs)
        layers.append(after)
    return layers[::-1]


def least_edits(letters: str, layers: list[tuple[int, ...]], state: int) -> tuple[str, int]:
    """The first of the cheapest audits in alphabetical order from a state on, and the state it ends in.

    Every edit on some cheapest way gets a rank by the first 1, 2, 4, ... letters of the audit that it begins. A rank
    over twice the length comes from two ranks: the edit's own, and that of the edit which its pointer names, as many
    letters on; the pointers double along. The last ranks choose the way, and the pointers list it.
    """
    names, ends, leaving = [], [], {}
    for turn, letter in enumerate(letters):
        for before in range(4):
            leaving[turn, before] = []
            for name, used, to, cost in edits(letter, before):
                if cost + layers[turn + used][to] == layers[turn][before]:
                    leaving[turn, before].append(len(names))
                    names.append(name)
                    ends.append((turn + used, to))
    stop = len(names)  # follows every last edit, and itself
    ranks = [ord(name) for name in names] + [0]
    # Edits that leave the same place differ in their initial, so one letter tells the best successor.
    pointers = [min(leaving.get(end, ()), key=ranks.__getitem__, default=stop) for end in ends] + [stop]
    doubled = []
    for _ in range((2 * len(letters)).bit_length()):
        doubled.append(pointers)
        pairs = [(rank, ranks[to]) for rank, to in zip(ranks, pointers, strict=True)]
        order = {pair: rank for rank, pair in enumerate(sorted(set(pairs)))}
        ranks = [order[pair] for pair in pairs]
        pointers = [pointers[to] for to in pointers]
    way = [min(leaving[0, state], key=ranks.__getitem__)]
    for pointers in doubled:
        way += [pointers[edit] for edit in way]
    way = [edit for edit in way if edit != stop]
    return "".join(names[edit] for edit in way), ends[way[-1]][1]


def cheapest_audit(letters: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given its turns' letters."""
    return _known_audit(letters) if len(letters) <= SHORT else _find_audit(letters)


def _find_audit(letters: str) -> tuple[int, str]:
    """Long conversations are worked on in stretches, to bound the memory."""
    stretches = [letters[k : k + STRETCH] for k in range(0, len(letters), STRETCH)]
    after = [CLOSING]
    for stretch in reversed(stretches):
        after.append(costs_to_go(stretch, after[-1])[0])
    cost, state, audit = after.pop()[START], START, []
    for stretch in stretches:
        part, state = least_edits(stretch, costs_to_go(stretch, after.pop()), state)
        audit.append(part)
    return cost, "".join(audit) + "I" * (CLOSING[state] // INSERT)


#: Short conversations of equal letters have the same audit.
_known_audit = lru_cache(maxsize=100_000)(_find_audit)


class Repair:
    """Writes a repaired conversation into a digest, turn by turn."""

    def __init__(self, audit: str):
        self.audit, self.next, self.state = audit, 0, START
        self.digest, self.lines = hashlib.sha256(), 0

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def _insert(self) -> None:
        while self.audit[self.next : self.next + 1] == "I":
            self.next += 1
            self.state = MADE[self.state]
            self._write(ROLES[self.state], "")

    def turn(self, role: str, text: str) -> None:
        self._insert()
        edit = self.audit[self.next]
        self.next += 1
        if edit == "K":
            self.state = KEPT[self.state, role[:1]]
            self._write(role, text)
        elif edit == "R":
            self.state = MADE[self.state]
            self._write(ROLES[self.state], text)

    def close(self) -> str:
        self._insert()
        return self.digest.hexdigest()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """The rows of a sorted partition, each with whether it begins a new conversation."""
    last: tuple = ()
    for batch in batches:
        for row in batch.to_pylist():
            yield (row["conv"],) != last, row
            last = (row["conv"],)


def _audited(schema: pa.Schema):
    """Counts the faults of each conversation of a sorted partition and finds its cheapest audit."""

    def summary(conv, letters: list[str], turns: list[int], counts: dict[str, int]) -> dict:
        cost, audit = cheapest_audit("".join(letters))
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return {"conv": conv, "gaps": gaps, **counts, "cost": cost, "audit": audit}

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, current = [], None
        for new, row in _runs(batches):
            if new:
                if current:
                    found.append(summary(*current))
                if len(found) >= 1000:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
                before = ""
                letters, turns, counts = [], [], dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
                current = row["conv"], letters, turns, counts
            initial, fault, turn = row["role"][:1], row["fault"], row["turn"]
            if fault:
                counts[fault] += 1
            counts["illegal"] += bool(before) and before + initial not in ("su", "ua", "au")
            before = initial or " "
            if turn is not None:  # smallest, largest and number of distinct turns, in ascending order
                turns[:] = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            known = initial if initial in ("s", "u", "a") else "x"
            letters.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)
        if current:
            found.append(summary(*current))
        yield pa.RecordBatch.from_pylist(found, schema)

    return audited


def _rewritten(schema: pa.Schema):
    """Digests each repaired conversation of a partition in which its audit comes before its turns."""

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, repair = [], None
        for new, row in _runs(batches):
            if new:
                if repair:
                    found[-1]["repaired_sha256"] = repair.close()
                if len(found) >= 1000:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
                found.append({name: row[name] for name in schema.names if name in row})
                repair = Repair(row["audit"])
            else:
                repair.turn(row["role"], row["text"])
        if repair:
            found[-1]["repaired_sha256"] = repair.close()
        yield pa.RecordBatch.from_pylist(found, schema)

    return rewritten


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, what the cheapest repair costs, the repair's audit and its digest.

    Turns are taken by number, NULL first; those with equal numbers by role, then by a digest of their text. A turn's
    first fault counts: ``blank`` (nothing but white space), ``duplicate`` (role and text occurred before) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at its end). Blank and duplicate turns must go, a truncated one that stays
    costs 1. ``gaps`` are turn numbers missing between the smallest and the largest, ``illegal`` the neighbours whose
    roles may not follow each other. NULL roles and texts count as one space, rows without conversation as one
    conversation. Other columns are not read, and no turns give no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(" "))
    visible = F.rtrim("text", F.lit(WHITE))
    cut = ~F.right(visible, F.lit(1)).isin(".", "!", "?")
    columns = [
        F.monotonically_increasing_id().alias("row"),
        F.col(conv_col).alias("conv"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit(" ")).alias("role"),
        text.alias("text"),
    ]
    rows = turns.select(*columns).withColumns({"digest": F.sha2("text", 256), "blank": visible == "", "cut": cut})
    rows = stored(rows, "conversation-turns")
    first = rows.groupBy("conv", "role", "digest").agg(F.min(F.struct("turn", "row"))["row"].alias("row"))
    marked = rows.drop("text").join(first.select("row", F.lit(True).alias("first")), "row", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    order = ["turn", "role", "digest", "row"]
    letters = marked.withColumn("fault", fault).repartition("conv").sortWithinPartitions("conv", *order)
    conv = f"conv {rows.schema['conv'].dataType.simpleString()}"
    letters = letters.select("conv", "turn", "role", "fault")
    empty = turns.sparkSession.createDataFrame([], f"{conv}, {RESULT}")
    audits = stored(letters.mapInArrow(_audited(to_arrow_schema(empty.schema)), empty.schema), "conversation-audits")
    both = audits.withColumn("turn_row", F.lit(False)).unionByName(
        rows.select("conv", *order, "text").withColumn("turn_row", F.lit(True)), allowMissingColumns=True
    )
    both = both.repartition("conv").sortWithinPartitions("conv", "turn_row", *order).drop("turn_row", "turn", "digest", "row")
    result = empty.withColumn("repaired_sha256", F.lit(None).cast("string"))
    return both.mapInArrow(_rewritten(to_arrow_schema(result.schema)), result.schema)

