"""Ranked search, min-hash groups and whitening against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from muleguard.llm import lexical_search, minhash_groups, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, component long, minima string, score long"


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda c: c.group().lower(), text or "")


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [f"w{int(pick.paretovariate(0.6)) % 900}" for _ in range(n)]


def odd_texts() -> dict[int, str | None]:
    return {900: None, 901: "", 902: " \t\n", 903: "--- !!", 904: "İSTANBUL Éa 😀 x", 905: "w1 " * 30_000, 906: "one two"}


def brute_force(docs: dict, items: dict, k: int) -> list[tuple]:
    counts = {i: Counter(TERM.findall(folded(t))) for i, t in docs.items()}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items.items():
        scores = Counter()
        for term, times in Counter(TERM.findall(folded(text))).items():
            for i, c in counts.items():
                if term in c:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    length = 75 + 25 * c.total() * n_docs // n_terms
                    scores[i] += times * weight * (10**9 * c[term] // (1000 * c[term] + 12 * length))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("round_terms", [1, lexical_search.ROUND_TERMS])
def test_search_ranks_like_brute_force(spark, monkeypatch, round_terms):
    monkeypatch.setattr(lexical_search, "ROUND_TERMS", round_terms)
    docs = {i: " ".join(prose(i % 150, 5 + i % 70)) for i in range(400)} | odd_texts()
    items = {1: " ".join(prose(3, 20)), 2: "w1 W1 w2, w3!", 3: "absent", 4: None, 5: "x éa ISTANBUL"}
    rows = [(i, t, 1, "m", 2) for i, t in docs.items()] + [(None, "w1 w2", 1, "m", 2)]
    asked = spark.createDataFrame([*items.items(), (2, items[2]), (None, "w1")], "item_id long, text string")
    got = lexical_search.best_documents(spark.createDataFrame(rows, DOCUMENTS), asked, 7)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 7)


def test_blocks_hold_every_row_once():
    values = np.random.default_rng(1).integers(1, 50, (12, 300))
    order, starts = lexical_search.similar_blocks(values, 8)
    assert sorted(order) == list(range(300)) and starts[0] == 0 and len(starts) > 5


def test_search_of_empty_tables_finds_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.best_documents(none, item).count() == 0
    assert lexical_search.best_documents(item.toDF("doc_id", "text"), item.limit(0)).count() == 0


@pytest.mark.parametrize("block", [3, minhash_groups.BLOCK])
def test_minhash_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_groups, "BLOCK", block)
    texts = dict(odd_texts()) | {907: "One TWO", 908: "w1 " * 20_000}
    for group in range(12):
        base = prose(100 + group, 60 + 10 * group)
        for copy in range(6):  # edits add up, so that distant copies link only through others
            texts[group * 10 + copy] = " ".join(base)
            base[7 * copy + 5] = f"edit{group}-{copy}"
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    want = {i: i for i in texts}
    for _ in range(6):
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    rows = [(i, t, 1, "m", 2) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, "one two", 1, "m", 2)], DOCUMENTS)
    got = {r.doc_id: r[1:] for r in minhash_groups.near_copy_groups(docs).collect()}
    assert got.pop(None) == (1, None, True)
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in texts}
    assert len(set(want.values())) < len(texts) - 20
    assert minhash_groups.near_copy_groups(docs.limit(0)).count() == 0


def test_texts_just_below_the_threshold_are_not_paired_up_in_tables(spark, monkeypatch):
    rows, pick = {}, np.random.default_rng(3)

    def counted(df, name):
        table = stored(df, name)
        rows[name] = max(rows.get(name, 0), table.count())
        return table

    stored = minhash_groups.stored
    monkeypatch.setattr(minhash_groups, "stored", counted)
    base, texts = prose(77, 400), []
    for copy in range(90):  # any two share about 0.75 of their shingles
        words = list(base)
        for place in pick.choice(400, 7, replace=False):
            words[place] = f"edit{copy}-{place}"
        texts.append((copy, " ".join(words)))
    got = minhash_groups.near_copy_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert got.where("kept").count() > 45
    assert max(rows.values()) <= rows["band-members"] <= minhash_groups.BANDS * 90


def test_only_texts_that_share_a_band_are_compared(spark, monkeypatch):
    compared, confirm = [], minhash_groups._confirm

    def watched(pairs, docs):
        compared.extend(r.doc_id for r in docs.collect())
        return confirm(pairs, docs)

    monkeypatch.setattr(minhash_groups, "_confirm", watched)
    texts = [(i, " ".join(f"t{i}-{k}" for k in range(60))) for i in range(20)]
    texts.append((20, texts[3][1] + " more"))
    got = minhash_groups.near_copy_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id for r in got.where("NOT kept").collect()} == {20}
    assert sorted(compared) == [3, 20]


def test_signatures_estimate_similarity():
    a = np.random.default_rng(5).integers(1, 1 << 63, 1000, dtype=np.uint64)
    for shared in (200, 500, 889):
        b = np.concatenate([a[:shared], np.random.default_rng(6).integers(1, 1 << 63, 1000 - shared, dtype=np.uint64)])
        agree = (minhash_groups.hash_minima(a) == minhash_groups.hash_minima(b)).mean()
        assert abs(agree - shared / (2000 - shared)) < 0.06


def test_whitening_matches_numpy(spark):
    pick = np.random.default_rng(2)
    values = pick.normal(size=(60, 5)) @ pick.normal(size=(5, 5))
    rows = [(i, v.tolist(), 0, 1) for i, v in enumerate(values)] + [(100 + i, values[0].tolist(), 0, 1) for i in range(40)]
    odd = [(200, None, 0, 1), (201, [1.0, None, 1.0, 1.0, 1.0], 0, 1), (202, [float("nan")] * 5, 0, 1),
           (203, [float("inf")] * 5, 0, 1), (204, [], 0, 1), (205, [1.0], 0, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, row long, n long")
    got = whitening.whiten(whitening.grid_vectors(table), 3).toPandas().sort_values(["vec_id", "component"])
    x = np.array([np.floor(64 * np.array(r[1])) + 1_000_000 for r in rows])
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(0)
    variances, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - total / n) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 3)), np.abs(want), atol=1e-9)
    assert got.deviation.tolist()[::3] == ((n * x - total) ** 2).sum(1).astype(int).tolist()
    assert (got.n == n).all() and (got.identity_error < 1e-9).all()
    assert np.allclose(got.explained[:3], variances[::-1][:3] / variances.sum())


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, x array<long>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(i, [i, 2 * i]) for i in range(9)], schema))
    assert line.select("component").distinct().count() == 1
