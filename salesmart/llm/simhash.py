"""Near-duplicate documents by SimHash fingerprints, found with fuzzy Golay-code keys.

Fingerprints have 64 bits and link at 4 or fewer differing bits. The bits are cut into five segments, so
two linked fingerprints agree in at least one whole segment. From the bits outside that segment come two
23-bit words; one of them holds at most 2 of the differing bits, so its Golay keys meet (see ``golay``).
A join key is the segment's value with one codeword number: about 25 bits, 53 keys a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.common import local_components
from salesmart.operators.components import connected_components
from salesmart.llm.golay import LENGTH, nearby_codewords
from salesmart.session import stored

MOST_BITS = 4
SEGMENTS = (13, 13, 13, 13, 12)
#: Keys with more fingerprints than this are split into tiles of about this size.
TILE = 4096
#: Hashes whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a whole text over shingles of ``shingle`` words, repeats included.

    A-Z are lower-cased and words lie between ASCII white space. A text of fewer words is one
    shingle, a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        n = len(words) - shingle + 1
        shingles = [line[a:b] for a, b in zip(starts[:n].tolist(), ends[shingle - 1 :].tolist(), strict=True)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _BLOCK):
        octets = hashes[k : k + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is the 64 bits as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = np.array([fingerprint(text.as_py() or "", shingle) for text in rows.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        scan, "id long, fingerprint long"
    )


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of unsigned fingerprints: (position of the fingerprint, key) without repeats."""
    places, keys = [], []
    offset = 0
    for number, width in enumerate(SEGMENTS):
        turned = (prints >> np.uint64(offset)) | (prints << np.uint64((64 - offset) % 64))
        same, rest = turned & np.uint64((1 << width) - 1), turned >> np.uint64(width)
        for word in range(2):
            codewords = nearby_codewords((rest >> np.uint64(word * LENGTH)) & np.uint64((1 << LENGTH) - 1))
            fresh = np.ones(codewords.shape, bool)
            fresh[:, 1:] = codewords[:, 1:] != codewords[:, :1]
            place, column = np.nonzero(fresh)
            code = codewords[place, column].astype(np.int64)
            places.append(place)
            keys.append((np.int64(2 * number + word) << 25) | (same.astype(np.int64)[place] << 12) | code)
        offset += width
    return np.concatenate(places), np.concatenate(keys)


def _linked(key: np.ndarray, tile: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among sorted rows of equal key and tile, as few as connect what is within ``most_bits``."""
    names, node = np.unique(prints, return_inverse=True)
    root = np.arange(len(names))
    ahead = np.arange(len(key) - 1)
    step = 1
    while len(ahead):
        ahead = ahead[ahead + step < len(key)]
        ahead = ahead[(key[ahead] == key[ahead + step]) & (tile[ahead] == tile[ahead + step])]
        near = ahead[np.bitwise_count(prints[ahead] ^ prints[ahead + step]) <= most_bits]
        new = near[root[node[near]] != root[node[near + step]]]
        if len(new):
            a, b = root[node[new]], root[node[new + step]]
            root = local_components(a, b, len(names))[root]
        step += 1
    moved = np.nonzero(root != np.arange(len(names)))[0]
    return names[moved], names[root[moved]]


def link_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``most_bits`` bits of each other.

    ``prints`` has one column of distinct, non-NULL signed longs. Within a key, members are compared with
    each other but only links that join two groups come out, so n near copies give n - 1 links or a few
    times that, not n squared. A key with very many members is split into pairs of tiles.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"keys are complete up to {MOST_BITS} differing bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            values = rows.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k in range(0, len(values), 8192):
                part = values[k : k + 8192]
                place, key = fuzzy_keys(part)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[place].view(np.int64))], names=["key", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for rows in batches:
            columns = [np.concatenate([old, new.to_numpy(zero_copy_only=False)]) for old, new in zip(held, rows.columns, strict=True)]
            key, part, _ = columns
            ends = np.nonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1]))[0]
            whole = ends[-1] + 1 if len(ends) else 0  # the last group may go on in the next batch
            held = [column[whole:] for column in columns]
            yield links(*(column[:whole] for column in columns))
        yield links(*held)

    def links(key: np.ndarray, part: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = _linked(key, part, values.view(np.uint64), most_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    keys = prints.mapInArrow(keyed, "key long, print long")
    large = stored(
        keys.groupBy("key").count().where(F.col("count") > tile).select("key", F.ceil(F.col("count") / tile).cast("int").alias("tiles")),
        "simhash-large-keys",
    )
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    split = keys.join(large, "key").select("key", "print", "tiles", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    tiles = split.select("key", (F.least("own", "other") * F.col("tiles") + F.greatest("own", "other") + 1).alias("part"), "print")
    small = keys.join(large, "key", "left_anti").select("key", F.lit(0).alias("part"), "print")
    return (
        small.union(tiles)
        .repartition("key", "part")
        .sortWithinPartitions("key", "part")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 4, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of near-duplicate documents: (id, fingerprint, component).

    Two documents link if their fingerprints differ in at most ``most_bits`` of 64 bits; ``component`` is the
    smallest id reachable over links, the document's own if it has none. Equal fingerprints are one node of
    the graph, so thousands of copies cost no more than one.

    NULL texts count as empty; texts without words have fingerprint 0 and link like others. A repeated id gives
    a row each. A NULL id stays NULL and names no component unless its group has no other id. An empty
    table gives no rows, and all other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-nodes")
    links = stored(link_fingerprints(nodes.select("fingerprint"), most_bits).distinct(), "fingerprint-links")
    groups = connected_components(links)
    member = nodes.join(groups, nodes.fingerprint == groups.id, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    member = stored(member, "fingerprint-groups")
    first = stored(member.groupBy("group").agg(F.min("first_id").alias("component")), "fingerprint-first")
    named = stored(member.join(first, "group").select(F.col("fingerprint").alias("node"), "component"), "fingerprint-components")
    return prints.join(named, F.col("fingerprint") == F.col("node")).select("id", "fingerprint", "component")
