"""Resampling, ranked search and source mixing against brute force on small invented tables."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import lexical_search, mixing, resampling
from quarry.operators.order import running_total

DOCS = "doc_id long, text string, source string, score long, rank int, size string, one int"  # with clashing names
VOCABULARY = ["the", "of", "and", "Ä", "É2", "日本語", "x", "tower", "river", "42", "Cat", "cat's", "moon-light"]


def sentence(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join(VOCABULARY[min(int(i), len(VOCABULARY) - 1)] for i in rng.exponential(3, n))


TEXTS = [None, "", " \n\t", "the", "the", "the THE, the.\x00of", sentence(20, 1), sentence(19, 2), sentence(300, 3),
         sentence(300, 3), sentence(20_000, 4), "q" * 50_000, "unseen words only", "é" * 30] + [
             sentence(5 + i % 60, 100 + i) for i in range(200)]
IDS = [None, *range(-3, len(TEXTS) - 5), 20]  # a null id, negative ones and a repeated one
SOURCES = ["web", "books", None, "Zeta", "é", "\U0001f600", "￮"]
ITEMS = [(1, "The river, the tower"), (2, None), (3, "nothing-known"), (4, "日本語 of x"), (4, "moon"), (None, "42 É2 ä"),
         (6, " ".join(VOCABULARY))]


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, SOURCES[n % 20 % 7], 7, 7, "s", 7) for n, (i, t) in enumerate(zip(IDS, TEXTS))], DOCS)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in ITEMS], "item_id long, text string, rank int")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_running_total_over_all_ranges(spark):
    rows = [(None if i % 7 == 0 else i * 37 % 101, i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(13)
    found = [tuple(r) for r in running_total(df, [df["k"], df["v"]], "v", "sum").collect()]
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert sorted(found, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) == [
        (*r, s) for r, s in zip(expected, np.cumsum([v for _, v in expected]).tolist())]


@pytest.mark.parametrize("seed", range(3))
def test_checksums_join(seed):
    rng = np.random.default_rng(seed)
    left, right = ([rng.bytes(int(n)) for n in rng.integers(0, 5000, 50)] for _ in range(2))
    crc = [np.array([zlib.crc32(b) for b in part]) for part in (left, right)]
    joined = resampling.joined_crc(*crc, np.array([len(b) for b in right]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(left, right)]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 97)])
def test_resampling_matches_direct_scores(docs, items, longest, buckets):
    def found_in(text):
        w = plain(text)
        runs = [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        return [zlib.crc32(r.encode()) % buckets for r in runs]

    raw, target = Counter(), Counter()
    for text in TEXTS:
        raw.update(found_in(text))
    for _, text in ITEMS:
        target.update(found_in(text))
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (raw.total() + buckets)
                                          / ((raw[b] + 1) * (target.total() + buckets)))) for b in range(buckets)}
    rows = []
    for doc_id, text in zip(IDS, TEXTS):
        runs = found_in(text)
        weight = sum(gain[b] for b in runs)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))),
                     len(plain(text))))
    part = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {r: i for i, r in enumerate(part[:30 * len(part) // 100], 1)}
    got = resampling.resample(docs, items, percent=30, longest=longest, buckets=buckets).collect()
    assert Counter(tuple(r) for r in got) == Counter((*r[:4], ranks.get(r), r[4]) for r in rows)


def test_the_dictionary_changes_nothing():
    texts, known = TEXTS * 2, resampling.WordDictionary()
    for _ in range(2):  # the second time the words are known
        for n, words, owner, found in resampling.feature_buckets(texts, 1, 1 << 32, known):
            assert found.tolist() == [zlib.crc32(w.encode()) for t in texts for w in plain(t)]
            assert words.tolist() == [len(plain(t)) for t in texts] and n == len(texts)
    assert 5 < len(known.automaton) < 40


@pytest.mark.parametrize("block, stretch, short", [(32_000_000, 2_048, 16), (4_000, 16, 4), (90_000, 5, 1)])
def test_search_matches_all_scores(docs, items, monkeypatch, block, stretch, short):
    terms = [Counter(plain(t)) for t in TEXTS]
    n, total = sum(bool(t) for t in terms), sum(t.total() for t in terms)
    asked = defaultdict(set)
    for item, text in ITEMS:
        asked[item].update(plain(text))
    expected = set()
    for item, words in asked.items():
        scored = []
        for doc_id, held in zip(IDS, terms):
            m = 10 + 90 * held.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in t for t in terms) + 1)))
                        * (1_000_000_000 * held[w] // (1000 * held[w] + 8 * m)) for w in words if held[w])
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        expected |= {(item, r, d, -s) for r, (s, _, _, d) in enumerate(sorted(scored)[:10], 1)}
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(lexical_search, "STRETCH", stretch)
    monkeypatch.setattr(lexical_search, "SHORT", short)
    assert {tuple(r) for r in lexical_search.search_documents(docs, items).collect()} == expected


def test_items_are_answered_in_groups(docs, items, monkeypatch):
    whole = {tuple(r) for r in lexical_search.search_documents(docs, items).collect()}
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    assert {tuple(r) for r in lexical_search.search_documents(docs, items).collect()} == whole


def direct_targets(sizes, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = {}, set(names)
    while left:
        rest = 1.5 * sum(sizes.values()) - sum(target.values())
        level = rest / sum(weight[s] for s in left)
        full = {s for s in left if weight[s] * level > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full}
        if not full:
            return target | {s: weight[s] * level for s in left}
        left -= full
    return target


def test_mix_reaches_its_targets(docs):
    rows = mixing.mix(docs).collect()
    expected = Counter((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or "")), SOURCES[n % 20 % 7])
                       for n, (i, t) in enumerate(zip(IDS, TEXTS)))
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in rows) == expected
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    target = direct_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert Counter(map(tuple, mixing.mix(docs.repartition(5)).collect())) == Counter(map(tuple, rows))


@pytest.mark.parametrize("share", [0.001, 0.4, 1.0, 1.3, 1.999, 2.0])
def test_balance_solves_the_constraint(share):
    rng = np.random.default_rng(8)
    size = np.unique(np.ceil(rng.lognormal(5, 2, 4000)))
    count = np.ceil(1e5 / size)
    tilt = mixing.balance(size, count, share * float((size * count).sum()), 2)
    reached = (size * count * np.minimum(2, np.exp(np.minimum(tilt * size, 1)))).sum()
    assert reached == pytest.approx(share * (size * count).sum(), rel=1e-6)


def test_empty_tables(empty, docs, items):
    assert resampling.resample(empty, items).count() == 0
    assert lexical_search.search_documents(empty, items).count() == 0
    assert mixing.mix(empty).count() == 0
    nothing = items.limit(0)
    assert resampling.resample(docs, nothing).count() == len(TEXTS)
    assert lexical_search.search_documents(docs, nothing).count() == 0
