"""Personal data in documents: e-mail and IP addresses, card and phone numbers.

Patterns with checks find well-formed data. A character tagger trained on such spans adds data that the
patterns miss: a number glued to other digits, a phone number without its country prefix or an e-mail address
with letters beyond ASCII, for instance.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bounded_sample
from salesmart.llm.tagger import Tagger, character_classes
from salesmart.session import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Domains with letters of any language.
ANY_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Every kind of personal data holds one of these.
ANCHOR = re.compile("[0-9@]")

#: The tagger reads windows of this many characters, each half overlapping the next.
WINDOW = 96
#: Windows that are tagged at once.
_BATCH = 1024

Span = tuple[int, int, int]  # start, kind, end


def digits(text: str) -> str:
    return "".join(character for character in text if "0" <= character <= "9")


def passes_luhn(number: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [int(digit) * 2 for digit in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(value - 9 * (value > 9) for value in doubled)) % 10 == 0


def is_ip(text: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in text.split(".")]  # a part may have thousands of leading zeros
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def is_card(text: str) -> bool:
    number = digits(text)
    return 12 <= len(number) <= 19 and passes_luhn(number)


def is_phone(text: str) -> bool:
    return 9 <= len(digits(text)) <= 15


def email_spans(text: str) -> list[Span]:
    """Addresses around each ``@``, from left to right without overlap, in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, 0, free))
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def address_around(text: str, first: int, end: int) -> tuple[int, int] | None:
    """The whole address, with letters of any language, whose only ``@`` lies between two places."""
    at = text.find("@", first, end)
    start = at
    while start > 0 and (text[start - 1].isalnum() or text[start - 1] in LOCAL_PART):
        start -= 1
    domain = ANY_DOMAIN.match(text, at + 1) if start < at else None
    if not domain or "@" in (text[start - 1 : start], text[domain.end() : domain.end() + 1]):
        return None
    last = domain[0].rpartition(".")[2]
    return (start, domain.end()) if len(last) > 1 and last[0].isalpha() else None


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data of a whole text, ordered by start, then kind."""
    if not ANCHOR.search(text):
        return []
    found = email_spans(text)
    for kind, (pattern, valid) in enumerate(((IP, is_ip), (CARD, is_card), (PHONE, is_phone)), 1):
        found += [(match.start(), kind, match.end()) for match in pattern.finditer(text) if valid(match[0])]
    return sorted(found)


def _tags(length: int, spans: list[Span], start: int = 0) -> np.ndarray:
    """0 outside; for kind k, 2k+1 where a span begins and 2k+2 inside it."""
    tags = np.zeros(length, np.int8)
    for first, kind, end in spans:
        if end > start and first < start + length:
            tags[max(0, first - start) : end - start] = 2 * kind + 2
            if first >= start:
                tags[first - start] = 2 * kind + 1
    return tags


def train_tagger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_docs: int = 4000, most_windows: int = 3000, size: int = 16
) -> Tagger | None:
    """Train on windows around pattern spans and other digits in about ``most_docs`` documents at most.

    Some phone numbers lose their country prefix in training and some e-mail addresses get letters beyond ASCII,
    so that the tagger learns those forms too. Returns None if no document holds a digit or ``@``.
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng(3)
        for rows in batches:
            found = []
            for text in rows["text"]:
                spans = pattern_spans(text)
                places = [first for first, _, _ in spans] + [match.start() for match in ANCHOR.finditer(text)][:: 40]
                for place in places[:8]:
                    start = max(0, place - int(random.integers(0, WINDOW - 24)))
                    part, own = text[start : start + WINDOW], spans
                    prefix = re.compile(r"\+[0-9]+ (?=\()").match(text, place)
                    if prefix and random.random() < 0.5:
                        cut = prefix.end() - place
                        part = (text[start:place] + text[prefix.end() :  start + WINDOW + cut])
                        own = [(a - cut * (a > place), kind, b - cut * (b > place)) for a, kind, b in spans]
                    elif random.random() < 0.5:
                        letters = list(part)
                        for first, kind, end in spans:
                            if kind == 0 and start <= first and end <= start + WINDOW:
                                for k in random.integers(first - start, end - start, 2):
                                    letters[k] = "ü" if letters[k].isalpha() else letters[k]
                        part = "".join(letters)
                    classes = np.zeros(WINDOW, np.int8)
                    classes[: len(part)] = character_classes(part)
                    found.append((classes.tobytes(), _tags(WINDOW, own, start).tobytes()))
            yield pd.DataFrame(found, columns=["classes", "tags"])

    anchored = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike(ANCHOR.pattern))
    sample = stored(bounded_sample(anchored, "id", most_docs).select("text").mapInPandas(windows, "classes binary, tags binary"), "tagger-windows")
    rows = sample.orderBy(F.xxhash64("classes"), "tags").limit(most_windows).collect()
    if not rows:
        return None
    tagger = Tagger.new(2 * len(KINDS) + 1, size)
    tagger.fit(*(np.stack([np.frombuffer(row[k], np.int8) for row in rows]).astype(np.int64) for k in range(2)))
    return tagger


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in whole texts.

    A text is cut into half windows. Each is decided by the window that has it in its middle, and spans are
    read off the joined tags, so a span may run over any number of windows. Only half windows with a digit
    or ``@``, and their neighbours, are read: what the tagger finds elsewhere can't be personal data.
    """
    half = WINDOW // 2
    inputs, places, tags = [], [], [None] * len(texts)
    for number, text in enumerate(texts):
        if not ANCHOR.search(text):
            continue
        classes = character_classes(text)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        blocks = np.unique(np.nonzero((points >= 48) & (points < 58) | (points == 64))[0] // half)
        blocks = np.unique(np.concatenate([blocks - 1, blocks, blocks + 1]))
        blocks = blocks[(blocks >= 0) & (blocks * half < len(text))]
        padded = np.zeros(len(text) + 2 * WINDOW, np.int8)
        padded[half // 2 : half // 2 + len(text)] = classes
        inputs.append(padded[blocks[:, None] * half + np.arange(WINDOW)])
        places += [(number, block) for block in blocks.tolist()]
        tags[number] = np.zeros(len(text) + half, np.int8)
    if inputs:
        windows = np.concatenate(inputs)
        for k in range(0, len(windows), _BATCH):
            middle = tagger.tag(windows[k : k + _BATCH].astype(np.int64))[:, half // 2 : half // 2 + half]
            for (number, block), part in zip(places[k : k + _BATCH], middle, strict=False):
                tags[number][block * half : block * half + half] = part
    return [[] if tag is None else _read_spans(tag[: len(text)]) for tag, text in zip(tags, texts, strict=True)]


def _read_spans(tags: np.ndarray) -> list[Span]:
    kinds = (tags.astype(np.int64) + 1) // 2  # 0 outside, then kind + 1
    edges = np.nonzero((np.diff(kinds, prepend=0) != 0) | ((tags % 2 == 1) & (kinds > 0)))[0].tolist() + [len(tags)]
    return [(a, int(kinds[a]) - 1, b) for a, b in zip(edges, edges[1:], strict=False) if kinds[a]]


class Taken:
    """Places of a text that spans cover, as disjoint stretches in order."""

    def __init__(self, spans: list[Span]):
        self.stretches: list[tuple[int, int]] = []
        for first, _, end in sorted(spans):
            if self.stretches and first < self.stretches[-1][1]:
                first, end = self.stretches[-1][0], max(end, self.stretches.pop()[1])
            self.stretches.append((first, end))

    def take(self, first: int, end: int) -> bool:
        """Cover a stretch too, unless it touches a covered one."""
        k = bisect_left(self.stretches, (first, end))
        free = (k == 0 or self.stretches[k - 1][1] <= first) and (k == len(self.stretches) or end <= self.stretches[k][0])
        if free:
            self.stretches.insert(k, (first, end))
        return free


def find_spans(tagger: Tagger | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each whole text the pattern spans, and the spans that the tagger adds.

    An added number is trimmed to the characters of its kind and passes the same checks; an added e-mail address is
    the whole one around its ``@``. Neither touches another span.
    """
    shapes = (None, IP, CARD, re.compile(r"[+(]?[0-9][ ().0-9-]+[0-9]"))
    checks = (None, is_ip, is_card, is_phone)
    found = []
    for text, guesses in zip(texts, tagged_spans(tagger, texts) if tagger else [[]] * len(texts), strict=True):
        base = pattern_spans(text)
        taken, more = Taken(base), []
        for first, kind, end in guesses:
            if kind:
                match = shapes[kind].search(text, first, end)
                span = match.span() if match and checks[kind](match[0]) else None
            else:
                span = address_around(text, first, end)
            if span and taken.take(*span):
                more.append((span[0], kind, span[1]))
        found.append((base, more))
    return found


def masked_spans(text: str, spans: list[Span]) -> list[Span]:
    """What to mask: the spans, with each e-mail address as a whole where a pattern found only part of it."""
    whole = []
    for first, kind, end in spans:
        around = None if kind else address_around(text, first, end)
        whole.append((min(first, around[0]), kind, max(end, around[1])) if around else (first, kind, end))
    return sorted(whole)


def describe_spans(spans: list[Span]) -> str:
    """``kind:start:end`` of spans by start, then kind, joined by commas; in code points, the end exclusive."""
    return ",".join(f"{KINDS[kind]}:{first}:{end}" for first, kind, end in sorted(spans))


def personal_spans(tagger: Tagger | None, text: Column) -> Column:
    """A struct of two arrays of (start, kind, end): ``base`` by patterns, ``added`` by the tagger. NULL is empty."""
    kind = "array<struct<start:int,kind:int,end:int>>"

    @F.pandas_udf(f"base {kind}, added {kind}")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = lambda spans: [{"start": a, "kind": k, "end": b} for a, k, b in spans]
        for part in texts:
            found = find_spans(tagger, part.fillna("").tolist())
            yield pd.DataFrame({"base": [rows(base) for base, _ in found], "added": [rows(more) for _, more in found]})

    return find(text.cast("string"))


def redacted(tagger: Tagger | None, text: Column) -> Column:
    """The whole text with each piece of personal data replaced by its kind, as in ``<EMAIL>``. NULL stays NULL."""

    @F.pandas_udf("string")
    def redact(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            clean = []
            for text, (base, more) in zip(part, find_spans(tagger, part.fillna("").tolist()), strict=True):
                kept, free = [], 0
                for first, kind, end in masked_spans(text, base + more) if text else []:
                    if first >= free:
                        kept += [text[free:first], f"<{KINDS[kind].upper()}>"]
                    free = max(free, end)
                clean.append("".join([*kept, text[free:]]) if kept else text)
            yield pd.Series(clean, dtype=object)

    return redact(text.cast("string"))
