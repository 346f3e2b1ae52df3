"""Packing token sequences of documents into training sequences of a fixed capacity.

Harmonic packing: a piece of n tokens belongs to class k = capacity // n, and a sequence of class k
takes exactly k pieces. No search for room is needed, so every task packs what it reads on its own, in
one pass and with at most one open sequence per class in memory. Documents may be cut, so a
piece that would leave a large gap is first cut to the next reciprocal of the capacity.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.encoding import id_bytes, word_encoder

PIECES = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
)
#: A piece stays whole if the sequences of its class leave at most one part in so many unused.
MOST_GAP = 50
#: Sequence ids of one task: task number times this, plus a counter.
TASK_IDS = 1 << 33


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces into which a document of ``tokens`` tokens is cut."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        pieces = capacity // rest
        fits = (capacity - pieces * rest) * MOST_GAP <= capacity
        part = rest if fits else capacity // (pieces + 1)
        lengths.append(part)
        rest -= part
    return lengths


class Packer:
    """Packs pieces (doc_id, start, length, ids, doc_tokens) one after another."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Places pieces into a sequence of their own."""
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[2]
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        start, tokens = 0, len(ids) // 4
        for length in cut_lengths(tokens, self.capacity):
            kind = self.capacity // length
            pieces = self.open.setdefault(kind, [])
            pieces.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], tokens))
            start += length
            if len(pieces) == kind:
                yield from self.close(self.open.pop(kind))

    def finish(self) -> Iterator[tuple]:
        """Pours the pieces of unfilled sequences together, cutting them to fill whole sequences.

        The last tokens go to sequences whose lengths are powers of two, which need no padding.
        """
        rest = [piece for kind in sorted(self.open) for piece in self.open[kind]]
        self.open = {}
        left = sum(piece[2] for piece in rest)
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc_id, start, length, ids, tokens = rest.pop(0)
                part = min(room, length)
                pieces.append((doc_id, start, part, ids[: 4 * part], tokens))
                if part < length:
                    rest.insert(0, (doc_id, start + part, length - part, ids[4 * part :], tokens))
                room -= part
            yield from self.close(pieces)


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts and pack them into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the text of a tokenizers JSON file; ``end_id`` follows each document's tokens.
    Returns one row per piece: where it starts in its document, its ids (``token_ids``, unsigned
    little-endian 32-bit), and its sequence and offset there. Every token lies in exactly one piece,
    offsets have no gaps, and only sequences that aren't full and whose length isn't a power of two
    need padding.

    A NULL or empty text is a document of the end token alone. Repeated rows and NULL ids are packed
    like any others, an empty table gives no rows, and all other columns are ignored.
    """
    columns = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    schema = pa.schema(list(zip(columns, kinds, strict=True)))
    end = id_bytes([end_id])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)], schema=schema
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary, id_bytes)
        packer = Packer(capacity, TaskContext.get().partitionId() * TASK_IDS)
        ready: list[tuple] = []
        size = 0
        for rows in batches:
            for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                for piece in packer.add(doc_id, b"".join(encoder.parts(text.as_py() or "")) + end):
                    ready.append(piece)
                    size += piece[2]
                    if size >= 1 << 21:
                        yield batch(ready)
                        ready, size = [], 0
        ready += packer.finish()
        if ready:
            yield batch(ready)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, PIECES)
