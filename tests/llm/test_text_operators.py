"""Text operators against brute force, the tokenizers library and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsfunnel.llm import copies, fingerprints, queries, repeats, sharding
from newsfunnel.llm.packing import WordMemo, first_fit_decreasing
from newsfunnel.session import stored
from tests.llm.cases import documents, folder, frame, prose


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The odd documents with an extra column whose name operators also use."""
    docs = frame(spark).selectExpr("*", "'x' as score", "1 as n_words", "2 as place", "3 as block")
    return folder(spark, str(tmp_path_factory.mktemp("docs")), documents=docs)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    return folder(spark, str(tmp_path_factory.mktemp("none")), documents=frame(spark, []), labels=labels,
                  pages=spark.createDataFrame([], "page_id long, url string, html string"),
                  embeddings=spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))


@pytest.mark.parametrize("job", ["nearest_vectors", "fingerprint_documents", "score_toxicity", "encode_documents", "shard_documents",
                                 "pack_documents", "link_near_copies", "remove_repeats", "archive_pages", "identify_languages"])
def test_empty_tables_give_empty_results(spark, empty, job):
    assert getattr(queries, job)(spark, empty).count() == 0


def test_tokens_are_those_of_the_library(spark, tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text, *_ in documents():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                 hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, queries.encode_documents(spark, tables).collect())) == expected


def test_packing_places_every_token_once(spark, tables):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = queries.pack_documents(spark, tables).collect()
    found, room = Counter(), defaultdict(list)
    for r in rows:
        found[r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens] += 1
        room[r.sequence_id].append((r.offset, r.length))
    expected = Counter()
    for doc_id, text, *_ in documents():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 2048):
            piece = ids[start:start + 2048]
            expected[doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert found == expected
    for pieces in room.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_words_of_odd_letters_and_signs_get_the_tokens_of_the_library():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    library, memo, pick = Tokenizer.from_str(definition), WordMemo(definition), random.Random(7)
    parts = [*"aAzZİıßÉéǅΣς\u0301\u0307ŉ.,;:!?-'½Ⅳ7 \n\t\xa0\u200b\u4e2d\U0001f600", "BİRLİĞİ", "the", "Straße"]
    texts = ["AVRUPA BİRLİĞİ, yarın", *("".join(pick.choices(parts, k=pick.randrange(1, 14))) for _ in range(6000))]
    for own in (texts, texts[::-1]):
        expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(own, add_special_tokens=False)]
        assert [t for t, a, b in zip(own, memo.encode(own), expected, strict=True) if a != b] == []


def test_words_of_plain_letters_skip_the_rules_and_get_the_tokens_of_the_library():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    library, memo, pick, seen = Tokenizer.from_str(definition), WordMemo(definition), random.Random(9), []

    class Watched:
        def encode_batch_fast(self, texts, add_special_tokens):
            seen.extend(texts)
            return library.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    memo.tokenizer = Watched()
    texts = [" ".join("".join(pick.choices("aeinrstßüéñжлω", k=pick.randrange(1, 12))) + pick.choice(["", ",", ".)"]) for _ in range(50))
             for _ in range(200)]
    expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert memo.encode(texts) == expected
    assert not any(c.isalpha() for t in seen for c in t)


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = np.random.default_rng(3).integers(1, 100, 400)
    bins, _ = first_fit_decreasing(lengths, 100)
    rooms: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fit = next((b for b, room in enumerate(rooms) if room >= lengths[i]), len(rooms))
        rooms += [100] * (fit == len(rooms))
        rooms[fit] -= lengths[i]
        assert bins[i] == fit


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 60)])
def test_near_copies_match_all_pairs(spark, size, percent):
    rows = documents()
    sets = [shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = copies.link_near_copies(frame(spark), size, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected


def test_a_large_group_of_near_copies_is_one_component(spark):
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:i % 90], f"own{i}", *base[i % 90 + 1:]]), "en", "s", 0) for i in range(600)]
    found = copies.link_near_copies(frame(spark, [*rows, (900, " ".join(base), "en", "s", 0)]), 4, 85).collect()
    assert {r.component_id for r in found} == {0}


def test_edited_and_cut_copies_of_one_text_take_few_comparisons(spark, monkeypatch):
    # Made-up words: each text changes, drops or cuts off other parts of one base text, and half of the texts occur twice.
    pick, base, texts = random.Random(5), [f"w{i}" for i in range(120)], []
    for i in range(500):
        words = base[:pick.randrange(75, 120)] if i % 5 == 0 else [*base]
        for _ in range(pick.randrange(6)):
            at = pick.randrange(len(words))
            words[at:at + 1] = [] if i % 3 == 0 else [f"new{pick.randrange(40)}"]
        texts += [" ".join(words)] * (1 + i % 2)
    sets = [shingles(t, 5) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    compared = {}

    def watched(df, name):
        found = stored(df, name)
        compared[name] = found.count()
        return found

    monkeypatch.setattr(copies, "stored", watched)
    found = copies.link_near_copies(frame(spark, [(i, t, "en", "s", 0) for i, t in enumerate(texts)]), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert len(set(group)) > 20
    assert compared["first_pairs"] + compared["pairs"] < 4 * len(texts)


def test_only_sets_that_meet_others_are_kept_whole(spark, monkeypatch):
    # Made-up words: two texts are near copies, all others have nothing in common; the tiny sketch takes every shingle for a frequent one.
    texts = [" ".join(f"own{i}x{k}" for k in range(60)) for i in range(40)]
    texts.append(texts[7] + " end")
    kept = {}

    def watched(df, name):
        found = stored(df, name)
        kept[name] = found.count()
        return found

    monkeypatch.setattr(copies, "stored", watched)
    found = copies.link_near_copies(frame(spark, [(i, t, "en", "s", 0) for i, t in enumerate(texts)]), 4, 85, sketch_bytes=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(40)} | {40: 7}
    assert kept["shingle_sets"] == 2


def test_near_copies_take_less_room_than_their_texts(spark, monkeypatch):
    texts = [prose(i // 2, 400) + " end" * (i % 2) for i in range(20)]
    whole, room = sum(map(len, texts)), {}

    def watched(df, name):
        found = stored(df, name)
        room[name] = sum(found.agg(F.sum(F.octet_length(c))).first()[0] or 0 for c, kind in found.dtypes if kind == "binary")
        return found

    monkeypatch.setattr(copies, "stored", watched)
    found = copies.link_near_copies(frame(spark, [(i, t, "en", "s", 0) for i, t in enumerate(texts)]), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(20)}
    assert 0 < room["shingle_sets"] <= room["shingles"] < 0.7 * whole


def test_repeats_match_a_search_of_all_windows(spark, tables):
    rows = documents()
    first: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - 12):
            window = tuple(words[i:i + 13])
            if doc_id is not None:
                first[window] = min(doc_id, first.get(window, doc_id))
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        gone = {i + k for i in range(len(words) - 12) for k in range(13)
                if doc_id is not None and first[tuple(words[i:i + 13])] < doc_id}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, queries.remove_repeats(spark, tables).collect())) == expected


def test_texts_without_repeats_keep_their_layout(spark):
    rows = repeats.remove_repeats(frame(spark, [(1, "a\n b  c", "en", "s", 7)]), keep_layout=True).collect()
    assert [(r.kept_text, r.source) for r in rows] == [("a\n b  c", "s")]


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rows = [(i, f"text {i % 700} " + "x" * (i % 97), "en", "s", 0) for i in range(3000)] + [(None, None, None, None, None)]
    found = sharding.shard(frame(spark, rows), 8).collect()
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert len(found) == len(rows) and len(size) == 8
    assert max(size.values()) < 1.06 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_text_that_overfills_shards_is_divided(spark):
    found = sharding.shard(frame(spark, [(i, "the same text", "en", "s", 0) for i in range(4000)]), 8).groupBy("shard").count().collect()
    assert len(found) == 8 and max(r["count"] for r in found) < 1.3 * min(r["count"] for r in found)


def test_words_of_many_texts_are_hashed_once_each():
    class Counted(fingerprints.WordHashes):
        asked = Counter()

        def __getitem__(self, word):
            self.asked[word] += 1
            return super().__getitem__(word)

    # Made-up texts: blanks and marks of several scripts, digits, letters that change their length or shape in small letters.
    marks = "".join(map(chr, range(0x2000, 0x2BFF)))
    texts = ["", " ", "\n12_3", "The cat, the dog.", "a\x1cb\x85c_d1e a\u00b2b \u2167", "\u0130stanbul \u03a3\u0391\u03a3 \u201cthe\u201d\u2014cat", "\u65e5\u672c\u3002\u8a9e",
             f"the {marks} cat{marks}dog", "the cat " * 50]
    hashes = Counted(fingerprints.ANCHORS)
    words = [re.findall(r"[^\W\d_]+", t.lower()) for t in texts]
    found = fingerprints.word_hashes(texts, hashes)
    assert hashes.asked.keys() - {""} == {w for own in words for w in own} and set(hashes.asked.values()) == {1}
    assert [list(f) for f in found] == [[xxhash.xxh32_intdigest(w) & ~1 | (w in fingerprints.ANCHORS) for w in own] for own in words]
    sets = fingerprints.signature_sets(texts, hashes)
    assert all(np.array_equal(fingerprints.signatures(t, hashes), s) for t, s in zip(texts, sets, strict=True))
    assert [len(s) for s in sets[:3]] == [0, 1, 1] and fingerprints.signature_sets([], hashes) == []


def test_fingerprints_of_documents_and_edited_copies(spark, tables):
    rows = sorted(documents(), key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    hashes = fingerprints.WordHashes(fingerprints.ANCHORS)
    expected = Counter()
    for i, (doc_id, text, *_) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        own, changed, other = (fingerprints.signatures(t, hashes) for t in (text, edited, after))
        expected[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprints.as_text(own),
                 fingerprints.as_text(changed), fingerprints.likeness(own, changed), fingerprints.likeness(own, other)] += 1
    assert Counter(map(tuple, queries.fingerprint_documents(spark, tables).collect())) == expected
    blocks = fingerprints.with_next(frame(spark), block_rows=5).groupBy("block").agg({"halo": "max"}).collect()
    assert len(blocks) > 3 and all(r["max(halo)"] for r in blocks)


@pytest.mark.parametrize("least", [0.2, 0.55, 1.0])
def test_near_duplicates_match_all_pairs(spark, least):
    hashes = fingerprints.WordHashes(fingerprints.ANCHORS)
    texts = [(i, r[1] or "") for i, r in enumerate(documents())]
    texts += [(100 + 10 * i + cut, " ".join(texts[i][1].split()[:12 * cut])) for i in range(12, 20) for cut in range(3, 10)]
    sets = {i: fingerprints.signatures(t, hashes) for i, t in texts}
    # Sets of 11 and 20 signatures whose likeness is 0.55 exactly.
    sets |= {900: np.arange(1, 12, dtype=np.uint32), 901: np.arange(1, 21, dtype=np.uint32)}
    first: dict[str, int] = {}
    expected = Counter()
    for i, own in sorted(sets.items()):
        known = first.setdefault(fingerprints.as_text(own), i)
        if known != i:
            expected[known, i, 1.0] += 1
            continue
        for other in first.values():
            both = len(set(own.tolist()) & set(sets[other].tolist()))
            if other != i and both and both / (len(own) + len(sets[other]) - both) >= least:
                expected[other, i, both / (len(own) + len(sets[other]) - both)] += 1
    table = spark.createDataFrame([(i, fingerprints.as_text(s)) for i, s in sets.items()], "doc_id long, fingerprint string")
    assert len(expected) >= 4
    assert Counter(map(tuple, fingerprints.near_duplicates(table, least).collect())) == expected
