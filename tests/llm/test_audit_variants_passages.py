"""Filter audit, spelling variants and earlier passages against brute force, on small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from basketlens.llm import earlier_passages, filter_audit, spelling_variants
from basketlens.llm.earlier_passages import WINDOW, FMIndex

SCHEMA = "doc_id long, text string, lang string, mark string, words string, part string, n long"


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None, str | None]]:
    shared, long = prose(1, 40), prose(2, 260)
    made = [
        (10, long, "en"),
        (3, long, None),
        (4, f"{prose(3, 30)} {shared} {prose(4, 9)}", "en"),
        (5, f"{shared}\n\t{prose(5, 230)} # {shared}", ""),
        (6, None, "de"),
        (7, "", "de"),
        (8, "two words", "en"),
        (9, "la la la " * 90, "de"),
        (11, f"{long} COSTS $5 NOW", "en"),
        (12, " \n\x0b ", "en"),
        (13, "ÄÖ É " * 80 + "SHOUTED " * 40, "en"),
        (14, " ".join(shared.split()[:WINDOW]), "en"),
        (15, " ".join(shared.split()[: WINDOW - 1]), "en"),
        (2, "la la la " * 300, "fr"),
    ]
    return made + [(20 + i, f"{prose(20 + i, 5)} {shared} {prose(70 + i, 5)}", "en") for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "x", "y", "z", 1) for i, t, lang in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# ---------------------------------------------------------------- earlier passages


def without_earlier(texts) -> dict:
    first: dict[tuple, int] = {}
    for i, t, _ in texts:
        w = words_of(t)
        for k in range(len(w) - WINDOW + 1):
            window = tuple(w[k : k + WINDOW])
            first[window] = min(i, first.get(window, i))
    out = {}
    for i, t, _ in texts:
        w = words_of(t)
        gone = {k + j for k in range(len(w) - WINDOW + 1) if first[tuple(w[k : k + WINDOW])] < i for j in range(WINDOW)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("shard_runs", [earlier_passages.SHARD_RUNS, 3])
def test_earlier_passages_equal_brute_force(docs, texts, monkeypatch, shard_runs):
    """Also where almost every phrase is too crowded for a shard."""
    monkeypatch.setattr(earlier_passages, "SHARD_RUNS", shard_runs)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in earlier_passages.without_earlier_passages(docs).collect()}
    assert got == without_earlier(texts)


def test_passages_of_odd_rows(spark, empty):
    assert earlier_passages.without_earlier_passages(empty).count() == 0
    one, other = prose(90, 30), prose(91, 30)
    rows = [(1, one), (1, one), (1, f"{other} {one}"), (2, other), (None, one)]
    got = earlier_passages.without_earlier_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got)
    assert removed == [(0, 30, 0), (1, 30, 0), (1, 30, 0), (1, 60, 0), (2, 30, 30)]


def test_index_finds_every_repeated_window():
    rng = np.random.default_rng(7)
    symbols = np.append(rng.integers(0, 3, 3000), 0)
    symbols[500:900] = symbols[1500:1900]
    starts = np.array([i for i in range(len(symbols) - WINDOW) if symbols[i : i + WINDOW].all()])
    windows = Counter(tuple(symbols[i : i + WINDOW]) for i in starts)
    found, low, high = FMIndex(symbols).matches(symbols, starts)
    assert {int(starts[i]): int(n) for i, n in zip(found, high - low)} == {
        int(i): windows[tuple(symbols[i : i + WINDOW])] for i in starts if windows[tuple(symbols[i : i + WINDOW])] > 1
    }


# ---------------------------------------------------------------- filter audit


def audited(texts, labels) -> dict:
    least: dict[str, int] = {}
    for i, t, _ in texts:
        least[t or ""] = min(i, least.get(t or "", i))
    parts: dict[str, list] = {}
    for i, t, lang in texts:
        t = t or ""
        w = words_of(t)
        fails = {
            "A": len(w) < 200,
            "B": 100 * len(set(w)) < 50 * len(w),
            "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": least[t] < i,
        }
        parts.setdefault(lang or "", []).append((fails, *labels.get(i, (0, 0))))
    out = {}
    for part, rows in parts.items():
        work = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[0][f]]
                left = [r for r in left if not r[0][f]]
                work[f] += len(gone)
                earlier = sum(r[0][f] for r in rows) - len(gone)
                only = sum(r[0][f] and sum(r[0].values()) == 1 for r in rows)
                good, toxic = sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)
                out[part, "".join(order), step] = [len(left), len(gone), earlier, only, good, toxic]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(work[order[step - 1]])
    return out


def test_filter_audit_equals_brute_force(spark, docs, texts, empty):
    labels = {i: (i % 2, int(i % 3 == 0)) for i, *_ in texts if i % 5}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(999, 1, 1), (10, None, None)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(filter_audit.failures(docs, table)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == audited(texts, labels)
    assert len(rows) == 600 * len({lang or "" for *_, lang in texts})
    assert filter_audit.audit(filter_audit.failures(empty, table)).count() == 0


def test_shapley_weights_share_out_the_whole():
    weights = filter_audit.shapley_weights(4)
    assert [sum(w[s] for w in weights) for s in range(16)] == [0] * 15 + [1]


# ---------------------------------------------------------------- spelling variants


def near(a: str, b: str) -> bool:
    def shorter(x):
        return {x[:i] + x[i + 1 :] for i in range(len(x))}

    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return a in shorter(b) or b in shorter(a)


def grouped(counts: dict) -> dict:
    out = {}
    for word, n in counts.items():
        others = [o for o in counts if abs(len(o) - len(word)) < 2 and near(word, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        usual = best is not None and counts[best] >= 5 * n
        out[word] = (best if usual else None, n, len(others), counts[best] if usual else None)
    return out


@pytest.mark.parametrize("cell_words", [spelling_variants.CELL_WORDS, 12])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, cell_words):
    """Also where the cells are so small that near words often lie in different ones."""
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    rng = random.Random(3)
    counts = {}
    for _ in range(120):
        word = "".join(rng.choice("abcdéö") for _ in range(rng.randint(3, 8)))
        counts[word] = 5 ** rng.randint(2, 7)
        for _ in range(4):
            at, letter = rng.randrange(len(word)), rng.choice("abcdéöÀ")
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]]) or "a"
            counts.setdefault(word, rng.choice([1, 5, 25, 125]))
    counts |= {"x" * 5000: 7, "x" * 5001: 70}
    rows = spark.createDataFrame([*counts.items(), ("", 9), (None, 3)], "word string, n long")
    got = {r.word: r for r in spelling_variants.spelling_variants(rows).collect()}
    expected = grouped(counts)
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == expected
    for word, row in got.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        assert row.root == root


def test_variants_of_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
