"""The N best segmentations of whole texts into the pieces of a SentencePiece vocabulary, and decoding.

A segmentation's score is the sum of its pieces' scores. Forward Viterbi scores over the lattice of pieces tell exactly
how well each beginning can be segmented, so an A* search from the end backwards meets whole segmentations in order
of their scores. Where no piece of the vocabulary runs from one word into the next, the forward scores of many distinct
words are found together, with what the second choice of each costs. Only where that cost is among the least of a text does
the text's N best need a word's other ways, and only those words are searched backwards.

Byte-pair vocabularies hold merge ranks in place of scores. Since merges are learned from the most frequent on,
``rank_scores`` turns ranks into log-probabilities by Zipf's law.
"""

from __future__ import annotations

import hashlib
import re
from bisect import insort
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm.encoding import Memory, id_bytes

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Scored below the worst piece by this much: a character that only bytes or the unknown piece can stand for.
UNKNOWN_PENALTY = 10.0
#: Longer words are searched one by one, since the others would wait for them.
SHORT = 48
#: Characters searched at the same time, and characters of text whose words are looked up together.
SEARCHED, TOGETHER = 1 << 15, 1 << 22
#: Flattens the beginning of Zipf's law.
RANK_SHIFT = 100
#: Words remembered between texts; those of the texts looked up together come on top.
REMEMBERED = 500_000
#: More than any code point.
CODES = 1 << 21

_SEGMENTERS: dict[tuple, Segmenter] = {}


class Way(NamedTuple):
    """One segmentation."""

    score: float
    ids: bytes
    pieces: int


class Beginnings:
    """All beginnings of pieces as a tree in arrays, so that many places of a text are looked up at once."""

    def __init__(self, pieces: dict[str, int]):
        numbers = {"": 0}
        steps = {}
        for text in pieces:
            for end in range(1, len(text) + 1):
                if text[:end] not in numbers:
                    steps[numbers[text[: end - 1]] * CODES + ord(text[end - 1])] = numbers[text[:end]] = len(numbers)
        self.steps = np.array(sorted(steps), dtype=np.int64)
        self.next = np.array([steps[step] for step in self.steps.tolist()])
        self.piece = np.array([pieces.get(text, -1) for text in numbers], dtype=np.int32)
        self.longest = max(map(len, pieces))

    def pieces_before(self, codes: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length, by place, length and word: the piece that ends there and its score, or minus infinity."""
        size, many = codes.shape
        longest = min(size, self.longest)
        found = np.zeros((size + 1) * longest * many, dtype=np.int32)
        gains = np.full(len(found), -np.inf)
        codes = np.append(codes.ravel(), np.zeros(many, dtype=np.int64))  # no piece holds the character 0
        starts, at = np.arange(size * many), np.zeros(size * many, dtype=np.int64)
        for length in range(1, longest + 1):
            step = at * CODES + codes[starts + (length - 1) * many]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = np.flatnonzero(self.steps[place] == step)
            starts, at = starts[known], self.next[place[known]]
            piece = self.piece[at]
            whole = np.flatnonzero(piece >= 0)
            start, word = np.divmod(starts[whole], many)
            place = ((start + length) * longest + length - 1) * many + word
            found[place] = piece[whole]
            gains[place] = scores[piece[whole]]
        return found.reshape(size + 1, longest, many), gains.reshape(size + 1, longest, many)


class Runs:
    """Many short arrays, stored one after another so that numpy joins any of them by number."""

    def __init__(self, kind: str, runs: Iterable[bytes] = ()):
        self.data = np.zeros(0, dtype=kind)
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)
        runs = list(runs)
        self.add(np.frombuffer(b"".join(runs), kind), np.array([len(run) for run in runs], dtype=np.int64) // self.data.itemsize)

    def add(self, data: np.ndarray, sizes: np.ndarray, numbers: np.ndarray | None = None) -> None:
        """Add runs of these sizes; ``numbers`` tells their places, each used once, if they aren't in order."""
        starts = len(self.data) + sizes.cumsum() - sizes
        if numbers is not None:
            order = np.argsort(numbers)
            starts, sizes = starts[order], sizes[order]
        self.data = np.concatenate([self.data, data])
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])

    def __getitem__(self, number: int) -> bytes:
        return self.data[self.starts[number] :][: self.sizes[number]].tobytes()

    def joined(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """These runs one after another, and the byte where each ends."""
        sizes = self.sizes[numbers]
        ends = sizes.cumsum()
        places = np.repeat(self.starts[numbers] - ends + sizes, sizes)
        places += np.arange(len(places))
        return self.data[places].tobytes(), ends * self.data.itemsize


class WordNumbers(dict):
    """Numbers of the words in the text after a space mark up to the next: one, or more around characters that no piece holds."""

    def __init__(self, find: re.Pattern, numbers: dict[str, int]):
        self.find, self.numbers = find.findall, numbers

    def __missing__(self, rest: str) -> tuple[int, ...]:
        numbers, words = self.numbers, self.find(SPACE + rest)
        if len(words) == 1:
            found = (numbers.setdefault(words[0], len(numbers)),)
        else:
            found = tuple([numbers.setdefault(word, len(numbers)) for word in words])
        self[rest] = found
        return found


class Segmenter:
    """Segments texts into pieces of one vocabulary, ``n`` ways each; ``scores`` by piece replace the vocabulary's own."""

    def __init__(self, model: bytes, n: int, scores: np.ndarray | None = None):
        self.processor, self.n = SentencePieceProcessor(model_proto=model), n
        size = self.processor.get_piece_size()
        special = lambda k: any(f(k) for f in (self.processor.is_byte, self.processor.is_control, self.processor.is_unknown, self.processor.is_unused))
        self.scores = np.array([self.processor.get_score(k) for k in range(size)]) if scores is None else scores
        self.texts = self.processor.id_to_piece(list(range(size)))
        numbers = {text: k for k, text in enumerate(self.texts) if not special(k)}
        self.pieces = {text: (float(self.scores[k]), id_bytes([k]), 1) for text, k in numbers.items()}
        self.bytes = {int(text[3:5], 16): k for k, text in enumerate(self.texts) if self.processor.is_byte(k)}
        spelled = [text.replace(SPACE, " ").encode() for text in self.texts]
        for value, k in self.bytes.items():
            spelled[k] = bytes([value])
        self.spelled = Runs("u1", spelled)
        self.tree = Beginnings(numbers)
        #: Every beginning of a piece: the piece if it is one itself, else None.
        self.beginnings = dict.fromkeys(text[:end] for text in self.pieces for end in range(1, len(text))) | self.pieces
        self.worst = min(score for score, _, _ in self.pieces.values()) - UNKNOWN_PENALTY
        self.crosses_words = any(SPACE in text.lstrip(SPACE) for text in self.pieces)
        listed = lambda characters: "".join(map(re.escape, sorted(characters)))
        self.short = re.compile(f"[{listed(text for text in self.pieces if len(text) == 1)}]{{1,{SHORT}}}")
        self.choices = Memory(self.search, REMEMBERED // 10)
        #: Text up to the next space mark after something else, or up to a character that no piece holds.
        self.words = re.compile(f"{SPACE}*[{listed(set(''.join(self.pieces)) - {SPACE})}]+|{SPACE}+|.", re.DOTALL)
        self.forget()

    def forget(self) -> None:
        """Start without any known words."""
        #: Words seen, and for each by number: ids of the best way, its score, what the second choice costs.
        self.numbers: dict[str, int] = {}
        self.best_ids = Runs("<u4")
        self.best = self.cost = np.zeros(0)
        self.after_mark = WordNumbers(self.words, self.numbers)

    def fallback(self, character: str) -> tuple[float, bytes, int]:
        """Bytes of a character that is no piece, or the unknown piece in a vocabulary without bytes."""
        ids = [self.bytes[x] for x in character.encode("utf-8", "replace")] if self.bytes else [self.processor.unk_id()]
        return self.worst, id_bytes(ids), len(ids)

    def search(self, text: str) -> list[Way]:
        """The ``n`` best ways for a word or text of any length and any characters, best first."""
        size, find = len(text), self.beginnings.get
        best = [0.0] + [-np.inf] * size
        into: list[list[tuple]] = [[] for _ in best]
        for start in range(size):
            so_far = best[start]
            for end in range(start + 1, size + 1):
                piece = known = find(text[start:end], False)
                if not piece and end == start + 1:
                    piece = self.fallback(text[start])
                if piece:
                    total = so_far + piece[0]
                    into[end].append((start, total, piece))
                    if total > best[end]:
                        best[end] = total
                if known is False:
                    break
        # Open ways by their best possible score; of equal ones the furthest goes first, so that ties end soon. Each
        # stands for a whole way of exactly that score, so no more need stay open than are still to be found.
        count = 0
        opened = [(-best[-1], size, count, 0.0, None)]
        found: list[Way] = []
        while opened and len(found) < self.n:
            _, place, _, done, after = opened.pop(0)
            if place == 0:
                ids, pieces = [], 0
                while after:
                    (_, part, number), after = after
                    ids.append(part)
                    pieces += number
                found.append(Way(done, b"".join(ids), pieces))
                continue
            room = self.n - len(found)
            for start, total, piece in into[place]:
                cost = -(total + done)
                if len(opened) == room:
                    if cost >= opened[-1][0]:
                        continue
                    opened.pop()
                count += 1
                insort(opened, (cost, start, count, piece[0] + done, (piece, after)))
        return found

    def score_short(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For many words of one length whose characters are all pieces: ids of the best ways, one after another, their numbers
        of pieces, their scores and the second choice's scores."""
        many, size = len(words), len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64).reshape(many, size).T
        pieces, gains = self.tree.pieces_before(codes, self.scores)
        best, second = np.zeros((size + 1, many)), np.full((size + 1, many), -np.inf)
        lengths, each = np.zeros((size + 1, many), dtype=np.int64), np.arange(many)
        for k in range(1, size + 1):
            back = min(k, self.tree.longest)
            gain = gains[k, :back][::-1]  # longest piece first
            total = best[k - back : k] + gain
            chosen = total.argmax(axis=0)
            best[k], lengths[k] = total[chosen, each], back - chosen
            total[chosen, each] = -np.inf
            second[k] = np.maximum(total.max(axis=0), (second[k - back : k] + gain).max(axis=0))
        place, path = np.full(many, size), []
        while place.any():
            length = lengths[place, each]
            path.append(np.where(place > 0, pieces[place, length - 1, each], -1))
            place = place - length
        path = np.column_stack(path[::-1])
        used = path >= 0
        return path[used].astype("<u4"), used.sum(axis=1), best[size], second[size]

    def split(self, text: str) -> np.ndarray:
        """The words of a normalised text by number; most are known by what lies between two space marks."""
        if text.startswith(SPACE) and SPACE * 2 not in text:
            found = chain.from_iterable(map(self.after_mark.__getitem__, text[1:].split(SPACE)))
        else:
            found = (self.numbers.setdefault(word, len(self.numbers)) for word in self.words.findall(text))
        return np.fromiter(found, dtype=np.int64)

    def remember(self, words: Iterable[str] = ()) -> None:
        """Score these words and all others that have a number but no score yet."""
        for word in words:
            self.numbers.setdefault(word, len(self.numbers))
        known = len(self.best)
        new = list(islice(self.numbers, known, None))
        if not new:
            return
        scored = []
        short = [word for word in new if self.short.fullmatch(word)]
        for size, alike in groupby(sorted(short, key=len), len):
            for part in batched(alike, max(1, SEARCHED // size)):
                ids, pieces, first, other = self.score_short(part)
                scored.append((list(map(self.numbers.__getitem__, part)), ids, pieces, first, first - other))
        for word in set(new).difference(short) if len(short) < len(new) else ():
            ways = self.search(word)
            cost = ways[0].score - ways[1].score if len(ways) > 1 else np.inf
            scored.append(([self.numbers[word]], np.frombuffer(ways[0].ids, "<u4"), [ways[0].pieces], [ways[0].score], [cost]))
        numbers, ids, pieces, best, cost = map(np.concatenate, zip(*scored, strict=True))
        self.best_ids.add(ids, pieces, numbers)
        order = np.argsort(numbers)
        self.best, self.cost = np.append(self.best, best[order]), np.append(self.cost, cost[order])

    def segment_all(self, texts: list[str]) -> Iterator[list[Way]]:
        """The ``n`` best ways for each whole text, best first; fewer if there are no more.

        A way among the n best departs from the best only in the n - 1 words whose second choice costs least.
        """
        normal = map(self.processor.normalize, texts)
        if self.crosses_words:
            yield from map(self.search, normal)
            return
        if max(len(self.numbers), len(self.after_mark)) > REMEMBERED:
            self.forget()
        split = list(map(self.split, normal))
        self.remember()
        words = list(self.numbers)
        for own in split:
            ids, ends = self.best_ids.joined(own)
            ends = [0, *ends.tolist()]
            changes: list[tuple[float, tuple]] = [(0.0, ())]
            changed = sorted(np.argsort(self.cost[own], kind="stable")[: self.n - 1].tolist())
            usual = {}
            for k in changed:
                ways = self.choices[words[own[k]]]
                usual[k] = ways[0].ids
                more = [
                    (lost + ways[0].score - way.score, (*made, (k, way.ids)) if m else made)
                    for lost, made in changes
                    for m, way in enumerate(ways)
                ]
                changes = sorted(more)[: self.n]
            start, *shared = (ids[ends[a + 1] : ends[b]] for a, b in pairwise([-1, *changed, len(own)]))
            total, found = float(self.best[own].sum()), []
            for lost, made in changes:
                chosen = usual | dict(made)
                whole = start + b"".join(chosen[k] + after for k, after in zip(changed, shared, strict=True))
                found.append(Way(total - lost, whole, len(whole) // 4))
            yield found

    def segment(self, text: str) -> list[Way]:
        """The ``n`` best ways for one whole text."""
        return next(self.segment_all([text]))

    def decode(self, ids: bytes) -> str:
        """The text of token ids: byte pieces make up characters, space marks are spaces, the first is dropped."""
        return self.spelled.joined(np.frombuffer(ids, "<u4"))[0].decode("utf-8", "replace").removeprefix(" ")


def segmenter(model: bytes, n: int, scores: np.ndarray | None = None) -> Segmenter:
    """The segmenter of this Python process, made once."""
    key = (hashlib.sha256(model + (b"" if scores is None else scores.tobytes())).digest(), n)
    if key not in _SEGMENTERS:
        _SEGMENTERS[key] = Segmenter(model, n, scores)
    return _SEGMENTERS[key]


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of rows, about ``TOGETHER`` characters at a time; NULL texts are empty."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(key)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= TOGETHER:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def rank_scores(model: bytes) -> np.ndarray:
    """Log-probability of every piece of a byte-pair vocabulary: the r-th merge is used in proportion to 1 / (r + 100)."""
    processor = SentencePieceProcessor(model_proto=model)
    given = np.array([processor.get_score(k) for k in range(processor.get_piece_size())])
    weights = 1 / (np.argsort(np.argsort(-given, kind="stable")) + RANK_SHIFT)
    return np.log(weights / weights.sum())


def best_segmentations(
    docs: DataFrame, model: bytes, n: int = 3, scores: np.ndarray | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``n`` best segmentations of every whole text: (id, rank, score, n_pieces, token_ids, restored).

    ``model`` is the content of a SentencePiece model file; ``scores`` replace its own, as ``rank_scores`` gives them for
    byte-pair vocabularies. ``token_ids`` are unsigned little-endian 32-bit numbers, and ``restored`` tells whether they
    decode to the text itself; they don't where the vocabulary's own normalisation changes it. Equal scores rank in a
    fixed order.

    NULL and empty texts have one segmentation without pieces. Repeated rows and NULL ids give rows of their own,
    an empty table gives no rows, and all other columns are ignored.
    """
    columns = "id long, rank int, score double, n_pieces long, token_ids binary, restored boolean"
    kinds = [pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.binary(), pa.bool_()]
    names = [column.split()[0] for column in columns.split(", ")]

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = segmenter(model, n, scores)
        rows, size = [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
        for ids, texts in text_groups(batches):
            for doc_id, text, ways in zip(ids, texts, own.segment_all(texts), strict=True):
                for rank, way in enumerate(ways, 1):
                    rows.append((doc_id, rank, way.score, way.pieces, way.ids, own.decode(way.ids) == text))
                    size += len(way.ids)
                if size >= 1 << 23:
                    yield pack()
                    rows, size = [], 0
        if rows:
            yield pack()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(segment, columns)
