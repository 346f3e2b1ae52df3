"""Mixing, manifests and conversation repair against plain versions, on small made-up rows with odd cases."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.llm import conversations, merkle, mixing

DOCUMENTS = "doc_id long, text string, source string, row string, place long, size long"


def documents(spark, rows):
    """Documents with columns whose names clash with those of the results."""
    return spark.createDataFrame([(*row, "r", 1, 2) for row in rows], DOCUMENTS)


def plain_targets(sizes: dict, weights: list[int], passes: int) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    targets, rest = {}, sum(sizes.values())
    while names:
        total = sum(weight[name] for name in names)
        full = [name for name in names if rest * weight[name] / total > passes * sizes[name]]
        if not full:
            return targets | {name: rest * weight[name] / total for name in names}
        targets |= {name: passes * sizes[name] for name in full}
        rest -= sum(passes * sizes[name] for name in full)
        names = [name for name in names if name not in full]
    return targets


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(4)
    rows = [(k, "oak  birch\tash " * chance.randint(0, 40), chance.choice(["b", "a", "é", None, "big", "big", "big"])) for k in range(400)]
    return [*rows, (7, "repeated id", "a"), (None, "no id", "a"), (None, "no id", "a"), (900, None, "b"), (901, "long " * 5000, "a"), (902, "", "empty"), (903, "\x1c x", "one")]


def test_mix_meets_the_targets_of_all_sources(spark, texts):
    copies = mixing.mix_sources(documents(spark, texts), [5, 2, 1]).collect()
    sizes, taken, documents_of = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for copy in copies:
        taken[copy.source] += copy.words
        documents_of[copy.row] += copy.words
        assert documents_of[copy.row] <= 3 * copy.size
    targets = plain_targets(sizes, [5, 2, 1], 3)
    assert len(documents_of) == len(texts)
    assert {copy.source: copy.target for copy in copies} == pytest.approx(targets)
    assert all(0 <= targets[source] - taken[source] < 1 for source in sizes)


def test_mix_keeps_its_proportions_from_beginning_to_end(spark, texts):
    short = [row for row in texts if len(row[1] or "") < 1000]
    copies = mixing.mix_sources(documents(spark, short), [5, 2, 1]).where("words > 0").orderBy("place").collect()
    assert [copy.place for copy in copies] == list(range(1, len(copies) + 1))
    so_far, first_half = 0, defaultdict(int)
    for copy in copies:
        so_far += copy.words
        if so_far <= sum(copy.words for copy in copies) / 2:
            first_half[copy.source] += copy.words
    assert first_half["big"] == pytest.approx(next(c.target for c in copies if c.source == "big") / 2, rel=0.1)
    again = mixing.mix_sources(documents(spark, short).repartition(5), [5, 2, 1]).where("words > 0").orderBy("place").collect()
    assert [(copy.id, copy.words) for copy in again] == [(copy.id, copy.words) for copy in copies]


def test_mix_of_nothing_is_empty(spark):
    assert mixing.mix_sources(documents(spark, []), [1]).count() == 0
    (left,) = mixing.mix_sources(documents(spark, [(1, None, None)]), [1]).collect()
    assert (left.words, left.place) == (0, None)


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, str | None]]]]:
    """The root, and for each leaf the digests beside its way up, each with 1 if it stands on the left."""
    places, proofs = list(range(len(leaves))), [[] for _ in leaves]
    while len(leaves) > 1:
        for proof, place in zip(proofs, places, strict=True):
            proof.append((place & 1, leaves[place ^ 1] if place ^ 1 < len(leaves) else None))
        leaves = [merkle.digest("".join(leaves[k : k + 2])) for k in range(0, len(leaves), 2)]
        places = [place // 2 for place in places]
    return leaves[0], proofs


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_equals_a_plain_tree(spark, texts, height):
    rows = documents(spark, texts[-60:]).withColumn("leaf", merkle.leaf_digest([F.col("doc_id"), F.col("text"), F.col("source")]))
    groups = defaultdict(list)
    for row in rows.collect():
        said = "".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:3])
        assert row.leaf == hashlib.sha256(said.encode()).hexdigest()
        groups[row.source].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda row: (row.doc_id is not None, row.doc_id or 0, row.leaf))
        trees[name] = plain_tree([row.leaf for row in groups[name]])
    root, tops = plain_tree([trees[name][0] for name in names])
    expected = []
    for name, top in zip(names, tops, strict=True):
        for row, proof in zip(groups[name], trees[name][1], strict=True):
            expected.append((row.leaf, trees[name][0], "".join(other for _, other in proof + top if other)))
    table, found_root = merkle.merkle_manifest(rows.withColumnRenamed("place", "at"), "source", "doc_id", "leaf", height)
    changed = table.select("leaf", "subroot", merkle.beside(F.col("way")), merkle.folded(F.col("leaf"), F.col("way")).alias("good"), merkle.folded(F.sha2("leaf", 256), F.col("way")).alias("bad"))
    found = changed.collect()
    assert found_root == root
    assert sorted(tuple(row[:3]) for row in found) == sorted(expected)
    assert all(row.good == root != row.bad for row in found)


def test_manifest_of_few_rows(spark):
    rows = spark.createDataFrame([("a", 1, "00")], "lang string, id long, leaf string")
    table, root = merkle.merkle_manifest(rows.limit(0), "lang", "id", "leaf")
    assert (table.count(), root) == (0, None)
    table, root = merkle.merkle_manifest(rows, "lang", "id", "leaf")
    assert [tuple(row) for row in table.collect()] == [("a", 1, "00", "00", "")]
    assert root == "00"


def plain_repair(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, list[tuple[str, int | None]]]:
    """Cheapest repair by trying edits in order of cost, then audit. Turns: role, whether it must go, whether truncated."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, state, written = heapq.heappop(queue)
        if k == len(turns) and state in ("", "a"):
            return cost, audit, list(written)
        if (k, state) in seen:
            continue
        seen.add((k, state))
        made = [role for role in ("user", "assistant") if role[0] in after[state]]
        ways = [(2, "I", k, role, None) for role in made]
        if k < len(turns):
            role, must_go, cut = turns[k]
            ways.append((3, "D", k + 1, None, None))
            if not must_go:
                ways += [(2 + cut, "R", k + 1, other, k) for other in made]
                ways += [(cut, "K", k + 1, role, k)] if role[:1] in tuple(after[state]) else []
        for more, edit, to, role, turn in ways:
            heapq.heappush(queue, (cost + more, audit + edit, to, role[0] if role else state, (*written, (role, turn)) if role else written))


def test_cheapest_audit_equals_a_plain_search(monkeypatch):
    chance = random.Random(2)
    cases = [[(chance.choice("suauax"), chance.random() < 0.2, chance.random() < 0.3) for _ in range(chance.randint(0, 9))] for _ in range(2000)]
    for stretch in (1024, 2):
        monkeypatch.setattr(conversations, "STRETCH", stretch)
        for turns in cases:
            letters = "".join("-" if must_go else role.upper() if cut else role for role, must_go, cut in turns)
            assert conversations._find_audit(letters) == plain_repair(turns)[:2]


def test_repair_equals_a_plain_version(spark):
    chance = random.Random(3)
    # Made-up turns: missing, blank, cut off and repeated ones, unknown roles, one long conversation.
    said = ["How are you?", "Fine.", "Fine. ", "cut off", "", " \n", None, "\x1c", "Ünï!", "a\nb."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(chance.choice([1, 2, 3, 4, 5, None, 9, 9, 9]), chance.choice([None, *range(30)]), chance.choice(roles), chance.choice(said)) for _ in range(300)]
    rows += [(77, k, roles[k % 2], f"{k}.") for k in range(3000)]
    turns = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn, " " if role is None else role, " " if text is None else text))
    expected = []
    for conv, group in groups.items():
        group.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.sha256(row[2].encode()).hexdigest()))
        seen, faults = set(), []
        for _, role, text in group:
            visible = re.findall(r"[^\x20\x09-\x0D]", text)
            faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit, written = plain_repair([(role, fault in ("blank", "duplicate"), fault == "truncated") for (_, role, _), fault in zip(group, faults, strict=True)])
        numbers = {turn for turn, _, _ in group if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(group, group[1:], strict=False))
        text = "\n".join(f"{role}:{'' if k is None else group[k][2]}" for role, k in written)
        counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
        expected.append((conv, gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()))
    found = [tuple(row) for row in conversations.repair_conversations(turns).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
