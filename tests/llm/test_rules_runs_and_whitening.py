"""Quality rules, runs of repeated words and whitened vectors against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from newsfunnel.llm import periods, quality, queries, whitening
from tests.llm.cases import documents, folder, frame, prose


def measures_of(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t\n\x0b\x0c\r]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(spark, tmp_path):
    texts = ["a b c d e " * 9, "one two three four five six one two three four five", "x\ny\nx\n \n \nx\r\nx\r", "a b a b a b a b a", "# | <p> ** \U0001f600 é",
             "\n\n", "lead " + "k l m n o p " * 2 + "k l m n"]
    rows = documents() + [(100 + i, t, None, None, None) for i, t in enumerate(texts)]
    where = folder(spark, str(tmp_path), documents=frame(spark, rows).selectExpr("*", "'x' as words", "1 as kept", "2 as limits"))
    found = queries.apply_quality_rules(spark, where).collect()
    expected = Counter((r[0], *measures_of(r[1])) for r in rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == expected
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept) and r.kept == (not r.base_failed and r.failed_rule is None)


def test_limits_follow_the_language_and_source(spark):
    long_words = "riverbanking stonecutting mapleforests quietudinous enginehouses"
    rows = [(i, prose(i, 80), "en", "s", 0) for i in range(300)] + [(1000 + i, prose(i, 80, long_words), "de", "s", 0) for i in range(300)]
    # The texts of source "t" always have a sign behind their words.
    rows += [(2000 + i, prose(i, 80).replace(" ", "# "), "en", "t", 0) for i in range(300)]
    odd = [(5000, prose(1, 80).replace(" ", "# "), "en", "s", 0), (5001, prose(1, 80, long_words), "en", "s", 0), (5002, prose(1, 80), "de", "s", 0),
           (5003, prose(1, 80), None, None, None), (5004, prose(2, 80).upper(), "en", "s", 0), (5005, None, "en", "s", 0)]
    found = {r.doc_id: r for r in quality.apply_rules(frame(spark, rows + odd)).collect()}
    assert np.mean([found[r[0]].kept for r in rows]) > 0.99
    assert [found[i].failed_rule for i in range(5000, 5006)] == ["symbol_share", "word_length", "word_length", None, "capital_share", None]
    assert found[5003].kept and found[5005].base_failed


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing each word with those before it."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_a_comparison_of_all_words(least):
    pick = random.Random(least)
    for _ in range(150):
        texts = []
        for _ in range(pick.randrange(1, 8)):
            letters, count = pick.choice([1, 2, 3, 40]), pick.choice([0, 1, 12, 13, 40, 90])
            own = [pick.randrange(letters) for _ in range(count)]
            if count > 12 and pick.random() < 0.6:
                start, period = pick.randrange(count), pick.randrange(1, count)
                own = [own[start + (i - start) % period] if i >= start and start + (i - start) % period < count else w for i, w in enumerate(own)]
            texts.append(own)
        text, start, length, period = periods.runs_of([np.array(t, np.int64) for t in texts], least)
        found = list(zip(text.tolist(), start.tolist(), length.tolist(), period.tolist(), strict=True))
        assert found == [(i, *run) for i, own in enumerate(texts) for run in all_runs(own, least)]


def test_collapsed_texts(spark):
    again = ["so " * 40, "intro " + "a b c " * 9 + "end", "x y " * 7 + "z " * 14 + "x y", " ".join(map(str, [*range(50), *range(50), 7]))]
    rows = documents() + [(100 + i, t, None, None, None) for i, t in enumerate(again)]
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")
        runs = all_runs(words, 12) if len(words) < 5000 else []
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected[doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = periods.collapse_runs(frame(spark, rows).selectExpr("*", "1 as runs", "2 as n_words"))
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect()) == expected
    one = {r.doc_id: r for r in periods.digested(found).where("doc_id in (5, 101)").collect()}
    assert one[5].n_runs == 0 and one[5].start is None and one[5].runs_sha256
    assert (one[101].start, one[101].length, one[101].period, one[101].exponent_milli) == (1, 27, 3, 9000)


def whitened(found, count: int) -> tuple[np.ndarray, list]:
    rows = sorted(found.collect(), key=lambda r: (r.id, r.component))
    return np.array([r.whitened for r in rows]).reshape(count, -1), rows


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    values = np.floor(rng.standard_normal((700, 9)) @ rng.standard_normal((9, 9)) * 50).astype(np.int64) + 10 ** 9
    values[:, 8] = values[:, 7]  # two equal dimensions: one direction has no variance
    values[200:450] = values[200]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [None] * 9), (902, [1, 2]), (903, [])]
    found, first = whitened(whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<long>").repartition(5)), len(values))
    exact = len(values) * values - values.sum(axis=0)
    centred = exact / len(values)
    own, axes = np.linalg.eigh(centred.T @ centred / len(values))
    own, axes = own[::-1][:8], axes[:, ::-1][:, :8]
    expected = centred @ axes / np.sqrt(own)
    assert found.shape == (700, 8)
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-9
    assert [int(r.deviation) for r in first[::8]] == (exact.astype(object) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in first[:8]], own / own.sum(), rtol=1e-9) and first[0].identity_error < 1e-8


def test_whitening_of_fractions_copies_and_nothing(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.standard_normal(6)]) for i in range(200)]
    found, first = whitened(whitening.whiten(table([*rows, (500, [float("nan")] * 6)]), 3), 200)
    assert np.abs(found.T @ found / 200 - np.eye(3)).max() < 1e-9 and first[0].deviation is None
    assert whitening.whiten(table([(i, [1.0, 2.0]) for i in range(20)])).count() == 0
    assert whitening.whiten(table([(1, None)])).count() == 0


def test_empty_tables(spark, tmp_path):
    where = folder(spark, str(tmp_path), documents=frame(spark, []))
    assert queries.apply_quality_rules(spark, where).count() == 0
    assert periods.collapse_runs(frame(spark, [])).count() == 0
