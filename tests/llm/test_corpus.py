"""Corpus operators against brute force on small invented tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (bpe, hamming_search, jaccard_join, license_rules, license_scan, packing, passage_dedup,
                        quality, suffix_sort, toxicity, warc, winnowing)

RNG = np.random.default_rng(5)
DOCS = "doc_id long, text string, score double, key string, id long"  # with clashing names
PASSAGE = " ".join(f"shared{i}" for i in range(70))


def words(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


TEXTS = [None, "", " ", "a", "a", "one two", words(200, 1), words(200, 1), words(200, 1) + " tail",
         "é" * 900 + words(40, 2), words(50, 3) + PASSAGE + words(50, 4), words(60, 5) + " " + PASSAGE,
         "ab " * 400, words(9000, 6), "All rights  RESERVED; CC BY-NC 4.0", words(30, 7).upper(), words(30, 7)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0.5, "k", 7) for i, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, empty):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for t in TEXTS]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    label[i] = min(label[i], label[j])
    found = by_id(jaccard_join.near_duplicates(docs, width=3, percent=90))
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(sets))] == [
        (len(s), c) for s, c in zip(sets, label)]
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_a_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    base, rng, texts = words(300, 90).split(), np.random.default_rng(91), []
    for i in range(150):  # copies of one text with 0 to 9 words replaced
        copy = list(base)
        for at in rng.choice(300, i % 10, replace=False) if i else []:
            copy[at] = f"other{i}x{at}"
        texts.append(" ".join(copy))
    compared, verified = [], jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(jaccard_join.near_duplicates(docs, width=3, percent=90))
    similar = [i for i in range(150) if i % 10 <= 5]
    assert {found[i]["component_id"] for i in similar} == {0}
    assert sum(compared) < len(texts), compared


def test_a_filter_before_a_join_keeps_all_wanted_rows(spark):
    rows = spark.range(100_000).select((F.col("id") - 500).alias("a"), F.lit("x").alias("b"))
    wanted = rows.filter("a % 50 = 0")
    left = jaccard_join._probably_in(rows, wanted, ["a", "b"])
    assert left.columns == ["a", "b"]
    assert left.join(wanted, ["a", "b"]).count() == 2_000 and left.count() < 12_000
    assert jaccard_join._probably_in(rows, wanted.filter("a is null"), ["a", "b"]).count() == 0


def compare_with_direct_count(found, texts):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[p:p + 400] for d in data for p in range(len(d) - 399))
    assert len(found) == len(texts)
    for row in found:
        d = data[row["row"]["doc_id"]]
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 399):
            if times[d[p:p + 400]] > 1:
                gone[p:p + 400] = True
        assert (d if row["kept"] is None else bytes(row["kept"])) == bytes(np.frombuffer(d, np.uint8)[~gone])
        assert (row["n_bytes"], row["n_removed"]) == (len(d), gone.sum())
        assert row["n_spans"] == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)


def test_repeated_passages_match_direct_count(docs, empty):
    compare_with_direct_count(passage_dedup.repeated_passages(docs).collect(), TEXTS)
    assert passage_dedup.repeated_passages(empty).count() == 0


def test_a_crowded_anchor_is_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "BUCKET_ROWS", 5)
    line = words(50, 50)  # 299 bytes, which go only where what is around them repeats as well
    texts = [f"{words(60, 51 + i % 7)[9 * i:]} {line} {words(60, 61 + i % 5)[:150 + 7 * i]}" for i in range(30)]
    texts += [" ".join([line] * 5), "-" * 3000, words(70, 70)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compare_with_direct_count(passage_dedup.repeated_passages(docs).collect(), texts)


def test_anchors_are_the_smallest_hashes_of_their_windows():
    data = words(300, 80).encode() + b"-" * 700
    at, h = passage_dedup.anchors(data[:900] + data, 96)
    span = 96 - passage_dedup.gram_of(96)
    assert np.diff(np.r_[0, at]).max() <= span + 1  # every string of 96 bytes holds one
    places = {bytes((data[:900] + data)[p:p + 96 - span]): v for p, v in zip(at, h)}
    assert len(places) == len(set(h)) and {900 + p for p in at[(at > 100) & (at < 700)]} <= set(at)


def test_dropping_passages_keeps_columns(spark, docs):
    left = passage_dedup.drop_repeated_passages(spark, docs, "")
    assert left.schema.simpleString() == docs.schema.simpleString()
    assert {r["doc_id"] for r in left.collect()} >= {3, 5, 10, 13}


def test_short_words_make_a_passage_too(spark):
    passage = " ".join("abcdefgh"[i * i % 7] for i in range(51))  # 101 bytes
    formula = words(17, 20)  # as long, but only a few words
    chinese = "".join(chr(0x4E00 + 37 * i) for i in range(60))
    texts = [f"{words(40, 21)} {passage} {words(40, 22)}", f"{words(40, 23)} {passage} {words(40, 24)}",
             f"{words(40, 25)} {formula} {words(40, 26)}", f"{words(40, 27)} {formula} {words(40, 28)}",
             f"{words(40, 29)} {chinese} {words(40, 30)}", f"{words(40, 31)} {chinese} {words(40, 32)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in passage_dedup.drop_repeated_passages(spark, docs, "").collect()}
    assert [left[i] for i in (2, 3)] == texts[2:4]
    for i, gone in ((0, passage), (1, passage), (4, chinese), (5, chinese)):
        assert gone not in left[i] and 0 <= len(texts[i]) - len(gone) - len(left[i]) <= 4  # and what both have around it


def test_one_row_of_each_class_whatever_the_ids(spark):
    near = words(200, 41)
    rows = [(None, words(90, 42)), (None, words(90, 43)), (None, words(90, 43)), (5, words(90, 44)), (5, words(90, 45)),
            (5, near), (3, near + " tail"), (None, near + " end"), (8, None), (9, " "), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in jaccard_join.keep_one_of_each(spark, docs, "").collect()]
    assert Counter(left) == Counter(rows[:2] + rows[3:5] + rows[6:7] + rows[8:])


def test_suffix_sort_orders_strings():
    rows = RNG.integers(0, 2, (300, 64)).astype(np.uint8)
    rows[100:200, :50] = rows[0, :50]
    group = RNG.integers(0, 3, 300)
    order, shared = suffix_sort.deep_shallow_sort(group, rows)
    sorted_rows = [(group[i], bytes(rows[i])) for i in order]
    assert sorted_rows == sorted(sorted_rows)
    assert shared[0] == -1 and all(
        (s == -1) == (a[0] != b[0]) and a[1][:max(s, 0)] == b[1][:max(s, 0)]
        for a, b, s in zip(sorted_rows, sorted_rows[1:], shared[1:]))


def test_encoding_equals_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.tokenizer_path()
    whole = tokenizers.Tokenizer.from_file(path)
    odd = ["a \n b \n\nc", "foo <|endoftext|> bar", " lead", "trail ", "日本語 テキスト" * 300, "x" * 5000, "\r\n \r\n x"]
    mine = bpe.Bpe(path)
    for text in [t or "" for t in TEXTS] + odd:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(mine.encode_chunked(text), "<u4").tolist() == ids
        assert mine.decode(np.array(ids, dtype=int)).decode() == text
    found = by_id(bpe.encoding_digests(docs, path))
    assert found[0]["n_tokens"] == 0
    assert found[13]["decoded_sha256"] == hashlib.sha256(TEXTS[13].encode()).hexdigest()


@pytest.mark.parametrize("blank", [" ", "\n", "\r\n"])
def test_two_million_blanks_in_a_row(spark, blank):
    text = "start" + blank * (2_000_000 // len(blank)) + "end " + words(40, 50)
    path = bpe.tokenizer_path()
    ids = pytest.importorskip("tokenizers").Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = bpe.encoding_digests(docs, path).first()
    assert found["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert found["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert packing.pack(docs, path).agg(F.sum("length")).first()[0] == len(ids) + 1


def test_packing_places_every_id_once(docs, empty):
    path = bpe.tokenizer_path()
    mine, held, covered = bpe.Bpe(path), {}, {}
    for r in packing.pack(docs, path, size=64).collect():
        ids = mine.encode(TEXTS[r["doc_id"]] or "") + packing.END
        part = ids[4 * r["start"]:4 * (r["start"] + r["length"])]
        assert zlib.crc32(part) == r["ids_crc32"] and len(ids) == 4 * r["doc_tokens"]
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        covered[r["doc_id"]] = covered.get(r["doc_id"], 0) + r["length"]
    for places in held.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sorted(held) == list(range(len(held)))
    assert covered == {i: len(mine.encode(t or "")) // 4 + 1 for i, t in enumerate(TEXTS)}
    assert packing.pack(empty, path).count() == 0


def test_packing_wastes_little():
    histogram = {n: int(c) for n, c in enumerate(RNG.poisson(40, 1023), 1)}
    patterns = packing.pack_histogram(histogram)
    assert sum(n * c for n, c in histogram.items()) > 0.98 * 1024 * sum(count for count, _ in patterns)


def test_archives_round_trip(spark, tmp_path):
    html = [None, "", "short", "short", "p" * 100, "p" * 100, "é\r\n\r\n" * 90, "é\r\n\r\n" * 90, "WARC/1.1\r\n" * 99]
    pages = spark.createDataFrame([(9 - i, None if i == 2 else "http://e.example/\n", h, 1) for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload int")
    warc.write_archives(pages, f"{tmp_path}/a", "2024-01-01T00:00:00Z")
    found = by_id(warc.read_archives(spark, f"{tmp_path}/a"), "page_id")
    for i, text in enumerate(html):
        payload = (text or "").encode()
        twins = [9 - j for j, h in enumerate(html) if (h or "").encode() == payload and len(payload) >= 100]
        refers = min(twins) if twins and min(twins) != 9 - i else None
        assert tuple(found[9 - i])[1:] == (len(payload), hashlib.sha256(payload).hexdigest(),
                                           "revisit" if refers is not None else "response", refers)
    with pytest.raises(ValueError):
        warc.parse_record(warc.record_bytes(1, None, b"x", "0" * 64, None, "d"))


def test_neighbours_reach_the_exact_ones(spark):
    x = np.random.default_rng(3).normal(size=(900, 24))
    x[500:520] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1020, [1.0])]
    found = hamming_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).collect()
    scores = x[::20] @ x.T
    scores[np.arange(45), np.arange(0, 900, 20)] = -np.inf
    best = {20 * q: set(np.lexsort([np.arange(900), -s])[:10].tolist()) for q, s in enumerate(scores.round(9))}
    assert len(found) == 450
    assert sum(r["vec_id"] in best[r["query_id"]] for r in found) >= 0.9 * 450


def test_fingerprints(docs, empty):
    found = by_id(winnowing.fingerprint_documents(docs))
    assert found[6]["fingerprint"] == found[7]["fingerprint"] and found[6]["near_next"] == 1.0
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text)
    assert found[13]["near_edited"] > 0.5 > found[13]["near_next"]
    assert winnowing.fingerprint_documents(empty).count() == 0


@pytest.mark.parametrize("joined", ["\n", "\t", ",", "\u3000", ""])
def test_fingerprints_without_blanks(spark, joined):
    letters = [chr(c) for c in np.random.default_rng(9).integers(0x4E00, 0x9FA0, 1200)]
    texts = ["".join(letters[:600]), "".join(letters[600:])] if not joined else [
        words(300, seed).replace(" ", joined) for seed in (10, 11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in winnowing.fingerprint_documents(docs).collect():
        assert row["near_edited"] > 0.5 > row["near_next"]


def test_winnowing_keeps_the_smallest_of_each_window(spark):
    text = words(60, 8) + " " + words(60, 8)
    kept = spark.createDataFrame([(text,)], "text string").select(winnowing.fingerprint(F.col("text")).alias("k"))
    row = kept.select(winnowing.positions(F.col("k")).alias("p"), winnowing.hashes(F.col("k")).alias("h")).first()
    assert max(np.diff(row["p"])) <= winnowing.WINDOW
    assert len(set(row["h"])) < len(row["h"])  # the repeated half is found again


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_license_scan(spark, empty, ansi):
    texts = {1: "CC BY-NC 4.0. cc-by; All rights\nreserved", 2: "GNU General Public License version 3",
             3: "SPDX-License-Identifier: MIT", 4: None, 5: "blind accomplices", 6: "éall rights reserved"}
    found = by_id(license_scan.scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert tuple(found[1])[1:6] == (10, 3, 0, 7, "cc-by,reserved")
    assert "cc-by-nc" in found[1]["labels"].split(",")
    assert found[2]["labels"] == "gpl,gpl-3.0" and found[3]["labels"] == "mit" and found[3]["score"] == 1.0
    assert tuple(found[4])[1:] == (0, 0, None, None, "", "", 0.0)
    assert found[5]["labels"] == "" and found[6]["n_base"] == 0
    assert license_scan.scan(empty).count() == 0


def matching_texts(parsed):
    """Texts that a parsed pattern matches, at least one for each way through it."""
    out = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            more = [chr(value)]
        elif kind == "IN":
            more = [chr(value[0][1]) if str(value[0][0]) == "LITERAL" else chr(value[0][1][0])
                    if str(value[0][0]) == "RANGE" else "1"]
        elif kind == "BRANCH":
            more = [t for part in value[1] for t in matching_texts(part)]
        elif kind == "SUBPATTERN":
            more = matching_texts(value[3])
        elif kind == "MAX_REPEAT":
            more = [t * n for t in matching_texts(value[2]) for n in {value[0], max(1, value[0])}]
        else:
            more = ["x" if kind == "ANY" else ""]
        out = [a + b for a in out for b in dict.fromkeys(more)]
    return out


def test_every_license_text_holds_a_keyword():
    for rule in license_rules.rules():
        for text in matching_texts(re._parser.parse(rule.pattern)):
            assert re.search(rule.pattern, text), (rule, text)
            assert any(k in text for k in rule.keywords), (rule, text)


@pytest.mark.parametrize("text, label", [
    ("Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa"), ("TOUS DROITS RÉSERVÉS", "reserved"),
    ("Alle Rechte vorbehalten", "reserved"), ("Todos los derechos reservados", "reserved"),
    ("Commercial license agreement", "proprietary"), ("NCSA open source license", "ncsa"),
    ("Do What The Fun You Want To Public License", "wtfpl")])
def test_license_names_without_other_words(spark, text, label):
    assert license_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["labels"] == label


@pytest.mark.parametrize("job, label, least", [(quality.quality_scores, "quality", 0.9), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = job(spark, root).join(labels, "doc_id").filter("held_out").select("score", label).toPandas()
    ranks, y = found["score"].rank(), found[label] == 1
    area = (ranks[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())
    assert area > least


def test_classifiers_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (quality, toxicity):
        score = module.scorer(module.fit(docs, labels, F.lit(True)))
        assert all(0 <= r["s"] <= 1 for r in docs.select(score("text").alias("s")).collect())


@pytest.mark.parametrize("insult, low, high", [
    ("你是大笨蛋", 0x4E00, 0x9FA0), ("schwachkopf", 97, 123), ("болван", 0x430, 0x450)])
def test_toxic_parts_of_long_words_count(insult, low, high):
    # The texts are made up for the test: random letters, with a mild insult inside half of them.
    rng = np.random.default_rng(12)
    clean = ["".join(map(chr, rng.integers(low, high, 80))) for _ in range(1600)]
    toxic = [t[:40] + insult + t[40:] for t in clean[:500]]
    found = [[np.unique(toxicity.buckets([t])[1]) for t in part] for part in (toxic[:300], toxic[300:400] + clean[500:1400])]
    model = toxicity.fit_non_negative(*found, prior=0.1)
    assert model.scores(toxic[400:]).min() > toxicity.DROP_FROM > model.scores(clean[1400:]).max()


def test_punctuation_beyond_ascii_ends_a_word():
    # "idiot" is a mild insult that stands for a toxic word in this test
    plain = set(toxicity.buckets(["idiot"])[1].tolist())
    for text in ("\u201cidiot\u201d", "\u00abidiot\u00bb", "you\u2014idiot\u2026", "\u300cidiot\u300d", "\u00a0idiot\u00a0"):
        assert plain <= set(toxicity.buckets([text])[1].tolist())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_clean_documents_stay(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    clean = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter("toxic = 0").join(docs, "doc_id")
    kept = toxicity.drop_toxic(spark, docs, root).join(clean.select("doc_id"), "doc_id", "left_semi")
    assert kept.count() > 0.9 * clean.count()


def test_intercept_gives_the_prior_as_mean():
    totals = np.append(np.zeros(900), RNG.exponential(9, 100))
    for prior in (0.01, 0.12, 0.6):
        assert (1 / (1 + np.exp(-totals - toxicity.intercept(totals, prior)))).mean() == pytest.approx(prior, rel=1e-6)
