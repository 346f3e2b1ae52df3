"""Text operators against plain versions, on small made-up rows with odd cases."""

import os
import random
import re
import textwrap
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import licenses, packing, personal_data, quality, segmentation, simhash, token_counts, toxicity
from salesmart.llm.encoding import WordEncoder, id_bytes, read_vocabulary
from salesmart.llm.golay import nearby_codewords
from salesmart.session import scratch_folder

WORDS = "amber birch cedar dune ember fjord grove heath islet juniper kelp larch maple north oak pine quartz reed".split()
SCHEMA = "doc_id long, text string, score double, id long, digest string, component string"
#: Made-up texts: none, empty, repeated, control characters, special tokens, a very long one.
ODD = [None, "", "a", "a", "  \n\t ", "x\x1cy \x1c z", "a <|endoftext|> b<|ENDOFTEXT|>", "É é ΑΣ I'll", "oak " * 30_000]


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + k, text, 0.5, 7, "d", "c") for k, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    lost = spark.createDataFrame([(None, "no id", 0.5, 7, "d", "c")], SCHEMA)
    return table(spark, ODD).union(lost)


@pytest.fixture(scope="module")
def prose():
    chance = random.Random(5)
    return [" ".join(chance.choices(WORDS, k=chance.randint(30, 90))) + "." for _ in range(300)]


def vocabulary(name):
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encoded(text, tokenizer):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library_and_reuse_the_cache(spark, odd):
    text, cache = vocabulary("byte_bpe_50k.json"), scratch_folder(spark, "test-cache")
    tokenizer = Tokenizer.from_str(text)
    expected = sorted((len((row.text or "").encode()), len(encoded(row.text, tokenizer))) for row in odd.collect())
    for _ in range(2):
        found = token_counts.count_tokens(odd, text, cache).collect()
        assert sorted((row.n_bytes, row.n_tokens) for row in found) == expected
        assert spark.read.parquet(cache).count() == len({row.text or "" for row in odd.collect()})
    assert token_counts.count_tokens(odd.limit(0), text, cache).count() == 0


def test_packing_keeps_every_token_once(spark, odd):
    text = vocabulary("word_bpe_49k.json")
    tokenizer, docs, sequences = Tokenizer.from_str(text), {}, {}
    for row in packing.pack_documents(odd, text, 2, capacity=256).collect():
        docs.setdefault(row.doc_id, []).append((row.start, bytes(row.token_ids)))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert {key: b"".join(ids for _, ids in sorted(parts)) for key, parts in docs.items()} == {
        row.doc_id: id_bytes([*encoded(row.text, tokenizer), 2]) for row in odd.collect()
    }
    lengths = []
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        lengths.append(sum(n for _, n in parts))
    assert max(lengths) <= 256
    assert sum(256 - n for n in lengths if n & (n - 1)) < 0.02 * sum(lengths)
    assert packing.pack_documents(odd.limit(0), text, 2).count() == 0


def test_plain_words_go_straight_to_the_model(monkeypatch):
    text = "Über (Amber), über fjord; señor's ça___ H\u0331 don't birch2 東京 oak<| Oak"  # made up, with a mark that joins h only
    encoder, whole = WordEncoder(vocabulary("word_bpe_49k.json"), id_bytes), []
    library_ids = encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda word: whole.append(word) or library_ids(word))
    for part in (text, text.replace("H\u0331", "").replace("<|", "")):
        assert b"".join(encoder.parts(part)) == id_bytes(library_ids(part))
    assert {"über", "fjord;", "ça___", "oak"}.isdisjoint(whole)
    assert {"señor's", "don't", "birch2", "東京", "H\u0331", "oak<|"} <= set(whole)


@pytest.mark.parametrize("tokens", [1, 85, 86, 255, 256, 257, 5000])
def test_cut_lengths_add_up(tokens):
    assert sum(packing.cut_lengths(tokens, 256)) == tokens


def test_words_two_bits_apart_share_a_golay_key():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    for a, b in [(0, 22), (3, 4), (11, 12), (7, 7)]:
        other = nearby_codewords(words ^ ((1 << a) | (1 << b)))
        assert (nearby_codewords(words)[:, :, None] == other[:, None, :]).any((1, 2)).all()


def plain_fingerprint(text):
    words = [word for word in text.encode().lower().split() if word]
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, prose):
    changed = [text.replace("oak", "ash", 1) for text in prose[:60]]  # close copies
    texts = [*ODD[:8], *prose, *changed, *prose[:40]]
    found = {row.id: row for row in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [plain_fingerprint(text or "") for text in texts]
    assert [found[k].fingerprint % (1 << 64) for k in range(len(texts))] == prints
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((group[a], group[b]))
                group = [low if own == high else own for own in group]
    assert [found[k].component for k in range(len(texts))] == group
    assert simhash.near_duplicates(table(spark, ["a"]).limit(0)).count() == 0


def test_large_keys_split_into_tiles_link_the_same(spark):
    base = 0x0123456789ABCDEF
    prints = sorted({base ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)} | {base})
    table = spark.createDataFrame([(value,) for value in prints], "fingerprint long")
    for tile in (50, 4096):
        links = simhash.link_fingerprints(table, 4, tile).distinct().collect()
        reached, edge = {base}, {base}
        while edge:
            edge = {b for row in links for a, b in ((row.a, row.b), (row.b, row.a)) if a in edge} - reached
            reached |= edge
        assert reached == set(prints)


def test_personal_data_by_patterns():
    text = "Ask a.b@mail.example.com, host 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, +1 (555) 010-9999."
    spans = personal_data.pattern_spans(text)
    assert [(personal_data.KINDS[kind], text[a:b]) for a, kind, b in spans] == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert personal_data.pattern_spans("@" * 50_000 + "1" * 50_000) == []


def test_tagger_learns_spans_and_masks_them(spark, prose):
    chance = random.Random(2)
    numbers = [f"+1 ({chance.randint(200, 999)}) 555-{chance.randint(1000, 9999)}" for _ in prose]  # made up for the test
    texts = [f"{text[:40]} {number} {text[40:]}" for text, number in zip(prose, numbers, strict=True)]
    docs = table(spark, [*texts, *ODD])
    tagger = personal_data.train_tagger(docs)
    found = personal_data.tagged_spans(tagger, texts[:100])
    right = sum((41, 3, 41 + len(number)) in spans for spans, number in zip(found, numbers, strict=False))
    assert right > 80
    masked = [row.text for row in docs.select(personal_data.redacted(tagger, F.col("text")).alias("text")).collect()]
    assert all("<PHONE>" in text and "555" not in text for text in masked[: len(texts)])
    assert masked[len(texts) :] == ODD
    assert personal_data.train_tagger(docs.limit(0)) is None


def test_tagger_adds_addresses_beyond_ascii(spark, prose):
    chance = random.Random(6)
    names = [f"{chance.choice(WORDS)}.{chance.choice(WORDS)}@{chance.choice(WORDS)}.{chance.choice(['com', 'org', 'de'])}" for _ in prose]
    tagger = personal_data.train_tagger(table(spark, [f"{text[:40]} {name} {text[40:]}" for text, name in zip(prose, names, strict=True)]))
    addresses = ["anna@müller.de", "jon.oak@bücher.example.org", "kim@åland.com", "eva.birch@köln.de"]  # made up for the test
    texts = [f"{text[:40]} {address} {text[40:]}" for text, address in zip(prose, addresses, strict=False)]
    assert [personal_data.pattern_spans(text) for text in texts] == [[]] * len(texts)
    assert [more for _, more in personal_data.find_spans(tagger, texts)] == [[(41, 0, 41 + len(address))] for address in addresses]
    assert personal_data.address_around("a@@b.de", 0, 7) is None


def plain_spans(text):
    """The four patterns as they are usually written, with their checks."""
    found = []
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    address = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    card, phone = r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"
    for kind, pattern in enumerate((email, address, card, phone)):
        for match in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", match[0])
            luhn = sum(sum(divmod(int(digit) * (1 + k % 2), 10)) for k, digit in enumerate(reversed(number)))
            good = (
                kind == 0
                or kind == 1 and all(int(part) <= 255 for part in match[0].split("."))
                or kind == 2 and 12 <= len(number) <= 19 and luhn % 10 == 0
                or kind == 3 and 9 <= len(number) <= 15
            )
            if good:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_patterns_equal_their_plain_versions():
    chance = random.Random(6)
    parts = ["a", "@", ".", "-", " ", "+", "(", "1", "25", "0", "4111 1111 1111 1111", "10.0.0.1", "b.de", "ü", "999"]
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 12)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_very_long_numbers_and_very_many(spark):
    long_number = "0" * 5000 + ".0.0.1"
    assert personal_data.pattern_spans(long_number) == [(0, 1, len(long_number))]
    assert personal_data.pattern_spans("1" * 5000 + ".0.0.1") == []
    many = "10.0.0.1, call 555 and " * 100_000
    docs = table(spark, [f"mail ann{k}@example.com or 10.0.0.{k}" for k in range(50)])
    ((base, more),) = personal_data.find_spans(personal_data.train_tagger(docs), [many])
    assert len(base) == 100_000
    assert all(a[2] <= b[0] for a, b in zip(sorted(base + more), sorted(base + more)[1:], strict=False))


def test_addresses_are_masked_as_a_whole(spark):
    docs = table(spark, ["to müller@web.de, or x@example.com.", None])  # made-up addresses
    assert [row[0] for row in docs.orderBy("doc_id").select(personal_data.redacted(None, F.col("text"))).collect()] == ["to <EMAIL>, or <EMAIL>.", None]


def test_toxicity_separates_held_out_documents(spark, prose):
    toxic = [f"{text[:50]} zorblax vexnut {text[50:]}" for text in prose[:100]]  # invented insults
    texts = [*toxic, *prose[100:], *ODD]
    labels = spark.createDataFrame([(k, int(k < 100)) for k in range(0, 300, 2)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = table(spark, texts)
    model = toxicity.fit_toxicity(docs, labels)
    scores = [row[0] for row in docs.select(toxicity.toxicity_score(model, F.col("text"))).collect()]
    assert min(scores[:100]) > 0.5 and max(scores[100:]) < 0.3
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    odds = toxicity.Voters(unlabelled.words)
    assert unlabelled.odds(odds.votes("you stupid idiot")) > unlabelled.odds(odds.votes("a fine day"))


def test_toxicity_learns_the_words_of_a_rare_language(spark):
    chance = random.Random(8)
    insults = ["zorblax"] * 600 + ["qimtuval"] * 12 + [""] * 1800  # invented insults of a common and a rare language
    docs = table(spark, [" ".join([*chance.choices(WORDS, k=12), word]) for word in insults])
    labels = spark.createDataFrame([(k, int(k < 612)) for k in range(len(insults)) if not 608 <= k < 612], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = [row[0] for row in docs.orderBy("doc_id").select(toxicity.toxicity_score(model, F.col("text"))).collect()]
    assert min(scores[:612]) > 0.5 and max(scores[612:]) < 0.3


def test_quality_separates_held_out_documents(spark, prose):
    texts = [*(" | ".join(text.upper().split()) for text in prose[:100]), *prose[100:], *ODD]
    labels = spark.createDataFrame([(k, int(k >= 100)) for k in range(0, 300, 2)] + [(None, 1), (5, None)], "doc_id long, quality int")
    docs = table(spark, texts)
    score = lambda model: [row[0] for row in docs.select(quality.quality_score(model, F.col("text"))).collect()]
    scores = score(quality.fit_quality(docs, labels))
    assert max(scores[:100]) < 0.3 and min(scores[100:300]) > 0.7
    assert all(0 <= value <= 1 for value in scores)
    assert set(score(quality.fit_quality(docs, labels.limit(0)))) == {0.5}


def test_isotonic_levels_never_fall():
    steps, levels = quality.isotonic(np.array([3.0, 1, 2, 2, 4]), np.array([0.0, 0, 1, 0, 1]))
    assert (np.diff(steps) >= 0).all() and (np.diff(levels) >= 0).all()
    assert levels[0] == 0 and levels[-1] == 1


def test_licenses_ignore_case_punctuation_and_owners(spark):
    full = next(text for name, text in licenses.KNOWN_LICENSES if name == "ISC" and "\n" in text)
    texts = [full.upper().replace(",", " "), f"Copyright (c) 2020 Someone\n{full}", "Some prose.\nReleased under the MIT licence\n", *ODD]
    found = {row.id: row for row in licenses.scan_licenses(table(spark, texts)).collect()}
    assert [found[k].license for k in range(3)] == ["ISC", "ISC", None]
    assert found[2].notices == ["MIT"]
    assert all(found[k].license is None and found[k].notices == [] for k in range(3, len(texts)))


def test_full_license_texts_are_found_in_their_usual_forms(spark):
    full = {name: text for name, text in reversed(licenses.full_texts())}  # the first form of each
    mit, bsd = full["MIT"].split("\n", 1)[1], full["BSD-3-Clause"]
    expected = [(" ".join(text.split()) if name.startswith(("MPL", "ISC")) else text, name) for name, text in full.items()]
    expected += [
        (mit, "MIT"),
        (f"The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n{mit}", "MIT"),
        ("Copyright (c) 2020 Someone. " + " ".join(mit.split()), "MIT"),
        ("\n\n".join(textwrap.fill(part, 60) for part in full["Apache-2.0"].split("\n\n")), "Apache-2.0"),
        (bsd.replace("the University", "Example Inc.").replace("THE REGENTS", "THE COPYRIGHT HOLDERS"), "BSD-3-Clause"),
        (mit.replace("free of charge", "for a fee"), None),
    ]
    header = 'Copyright 2020 Someone\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use it otherwise.'
    found = {row.id: row for row in licenses.scan_licenses(table(spark, [*(text for text, _ in expected), header])).collect()}
    assert [found[k].license for k in range(len(expected))] == [name for _, name in expected]
    assert {"Apache-2.0", "BSD-2-Clause", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0", "CC-BY-SA-4.0"} <= full.keys()
    assert found[len(expected)].notices == ["Apache-2.0"]


def all_segmentations(segmenter, text):
    """Score of every way to segment a normalised text."""
    if not text:
        return [0.0]
    found = []
    for end in range(1, len(text) + 1):
        piece = segmenter.pieces.get(text[:end]) or (segmenter.fallback(text[0]) if end == 1 else None)
        if piece:
            found += [piece[0] + score for score in all_segmentations(segmenter, text[end:])]
    return found


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.mark.parametrize("text", ["the cat", " in  a", "aaaaaa", "é☃ x"])
def test_best_segmentations_match_all_segmentations(model, text):
    segmenter = segmentation.Segmenter(model, 5)
    ways = segmenter.segment(text)
    assert [way.score for way in ways] == sorted(all_segmentations(segmenter, segmenter.processor.normalize(text)), reverse=True)[:5]
    assert len({way.ids for way in ways}) == len(ways)
    assert {segmenter.decode(way.ids) for way in ways} == {text}


def test_words_scored_together_equal_words_searched_alone(model, prose):
    segmenter = segmentation.Segmenter(model, 4, segmentation.rank_scores(model))
    text = " ".join(prose[:20]) + " Unbelievably\nZweitausend  r\u00e9sum\u00e9 \u2603 x\0y " + "ab" * 40
    segmenter.remember(dict.fromkeys(segmenter.words.findall(segmenter.processor.normalize(text))))
    for word, number in segmenter.numbers.items():
        ways = segmenter.search(word)
        second = ways[0].score - ways[1].score if len(ways) > 1 else np.inf
        assert (segmenter.best[number], segmenter.cost[number]) == pytest.approx((ways[0].score, second))
        assert segmenter.best_ids[number] in {way.ids for way in ways if way.score == pytest.approx(ways[0].score)}
    assert {segmenter.decode(way.ids) for way in segmenter.segment(text)} == {text}


def test_known_words_are_not_looked_at_again(model):
    segmenter = segmentation.Segmenter(model, 3)
    pattern, looked_at = segmenter.words, []
    segmenter.words = SimpleNamespace(findall=lambda text: looked_at.append(text) or pattern.findall(text))
    segmenter.forget()
    texts = [" ".join(["the cat\nsat"] * 1000), "the  cat ", " the\n\ncat", "\n", ""]
    for text, ways in zip(texts, segmenter.segment_all(texts), strict=True):
        assert {segmenter.decode(way.ids) for way in ways} == {text}
        words = list(segmenter.numbers)
        normal = segmenter.processor.normalize(text)
        assert [words[k] for k in segmenter.split(normal)] == pattern.findall(normal)
    assert sum(map(len, looked_at)) < 100


def test_rank_scores_prefer_the_encoding_of_the_library(model):
    segmenter = segmentation.Segmenter(model, 1, segmentation.rank_scores(model))
    assert np.exp(segmenter.scores).sum() == pytest.approx(1)
    words = "the people of this country have given their time to public works".split()
    assert [segmenter.segment(word)[0].ids for word in words] == [id_bytes(ids) for ids in segmenter.processor.encode(words)]


def test_segmentations_of_odd_texts_restore_them(spark, odd, model):
    rows = segmentation.best_segmentations(odd, model, n=2).collect()
    assert all(row.restored for row in rows)
    assert {row.id for row in rows if row["rank"] == 1} == {*range(len(ODD)), None}
    assert segmentation.best_segmentations(odd.limit(0), model).count() == 0
