import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import documents as docs
from quarry.operators import matching
from quarry.plans import recruiting as r
from quarry.plans import recruiting_sql as q
from conftest import assert_same_rows

CASES = [
    (r.question_bank_explode, q.QUESTION_BANK_EXPLODE_SQL),
    (r.resume_lines, q.RESUME_LINES_SQL),
    (r.resume_dedup, q.RESUME_DEDUP_SQL),
    (r.text_tokenize, q.TEXT_TOKENIZE_SQL),
    (r.text_frequencies, q.TEXT_FREQUENCIES_SQL),
    (r.doc_contacts, q.DOC_CONTACTS_SQL),
    (r.doc_skills, q.DOC_SKILLS_SQL),
    (r.doc_qualifications, q.DOC_QUALIFICATIONS_SQL),
    (r.target_lookup, q.TARGET_LOOKUP_SQL),
    (r.keyword_jaccard, q.KEYWORD_JACCARD_SQL),
    (r.chunk_paragraphs, q.CHUNK_PARAGRAPHS_SQL),
    (r.vector_index, q.VECTOR_INDEX_SQL),
    (r.vector_top_k, q.VECTOR_TOP_K_SQL),
    (r.answer_score, q.ANSWER_SCORE_SQL),
    (r.session_outcome, q.SESSION_OUTCOME_SQL),
    (r.text_statistics, q.TEXT_STATISTICS_SQL),
    (r.doc_normalize, q.DOC_NORMALIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root, tol=1e-6)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), sql, odd_root, tol=1e-6)


STOP = set(matching.TFIDF_STOP_WORDS)


def _terms(text):
    t = "".join(c for c in unicodedata.normalize("NFKD", text.lower())
                if not unicodedata.combining(c))
    toks = [w for w in re.findall(r"\b\w\w+\b", t) if w not in STOP]
    return toks + [a + " " + b for a, b in zip(toks, toks[1:])]


def _pair_tfidf(a, b, max_features=5000):
    ca, cb = Counter(_terms(a)), Counter(_terms(b))
    vocab = sorted(set(ca) | set(cb), key=lambda t: (-(ca[t] + cb[t]), t))[:max_features]
    idf = {t: math.log(3 / (1 + (t in ca) + (t in cb))) + 1 for t in vocab}
    va = {t: ca[t] * idf[t] for t in vocab}
    vb = {t: cb[t] * idf[t] for t in vocab}
    na = math.sqrt(sum(v * v for v in va.values()))
    nb = math.sqrt(sum(v * v for v in vb.values()))
    if na == 0 or nb == 0:
        return 0.0
    return sum(va[t] * vb[t] for t in vocab) / (na * nb)


def test_tfidf_against_direct_formula(spark, root):
    pairs = r.targets(spark, root).select("doc_id", "text", "description").collect()
    got = {x.doc_id: x.similarity for x in r.tfidf_pair_similarity(spark, root).collect()}
    for p in pairs[:40]:
        assert got[p.doc_id] == pytest.approx(_pair_tfidf(p.text, p.description), abs=1e-9)


def test_tfidf_feature_cap(spark):
    # invented texts: one long document whose terms exceed a small cap
    df = spark.createDataFrame([(1, "alpha beta gamma delta alpha beta alpha", "alpha zeta"),
                                (2, "", "alpha"), (3, "the and of", "is it")],
                               "doc_id int, a string, b string")
    got = {x.doc_id: x.similarity for x in
           matching.pair_tfidf_similarity(df, "doc_id", "a", "b", max_features=3).collect()}
    assert got[1] == pytest.approx(_pair_tfidf("alpha beta gamma delta alpha beta alpha",
                                               "alpha zeta", 3))
    assert got[2] == 0.0 and got[3] == 0.0


def test_normalize_and_name(spark):
    # made-up résumé heads for the test
    df = spark.createDataFrame([
        (1, "J O H N   D O E\nanna@x.example.com", "john_doe_cv.pdf"),
        (2, "RESUME\nMaria Lopez Garcia\n", "m.pdf"),
        (3, "curriculum vitae\n+1 555 123 4567\nstuff", "Anil_Kumar_resume.docx"),
        (4, "", "x.txt")], "doc_id int, text string, file_name string")
    out = {x.doc_id: x for x in df.select(
        "doc_id", docs.normalize_text(F.col("text")).alias("norm"),
        docs.candidate_name(F.col("text"), F.col("file_name")).alias("name")).collect()}
    assert out[1].norm.split("\n")[0] == "John Doe" and out[1].name == "John Doe"
    assert out[2].name == "Maria Lopez Garcia"
    assert out[3].name == "Anil Kumar"
    assert out[4].name == "X" and out[4].norm == ""


def test_skill_and_degree_boundaries(spark):
    # invented text exercising the term boundaries
    df = spark.createDataFrame([(1, "Knows C++ and c#, JavaScript; ME in AI; resume; B.Tech."),
                                (2, "cplusplus go-getter BE me")], "doc_id int, text string")
    out = {x.doc_id: x for x in df.select("doc_id", docs.skills(F.col("text")).alias("s"),
                                          docs.degrees(F.col("text")).alias("d")).collect()}
    assert out[1].s == ["c#", "c++", "javascript"]
    assert out[1].d == ["B.Tech", "ME"]
    assert out[2].s == ["go"] and out[2].d == ["BE"]


def test_sections_keep_repeated_headings(spark):
    text = "Name\nEducation\nBSc\nSkills\npython\nEducation\nMSc\n\n"
    df = spark.createDataFrame([(1, text)], "doc_id int, text string")
    got = {x.section: x.text for x in docs.sections(df).collect()}
    assert got == {"general": "Name", "education": "Education\nBSc\nEducation\nMSc",
                   "skills": "Skills\npython"}


def test_vocabulary_and_padding(spark, root):
    vocab = r.text_vocabulary(spark, root).collect()
    ids = sorted(v.id for v in vocab)
    assert ids == list(range(len(ids))) and len(ids) <= r.VOCAB_MAX_SIZE + 2
    real = [v for v in vocab if v.id >= 2]
    assert all(v["count"] >= 2 for v in real)
    order = sorted(real, key=lambda v: (-v["count"], v.token))
    assert [v.id for v in order] == list(range(2, len(real) + 2))
    enc = r.text_encode_pad(spark, root).collect()
    assert all(len(e.ids) == r.PAD_LENGTH for e in enc)
    assert all(all(i == 0 for i in e.ids[e.n_real:]) for e in enc)


def test_outbox_renders_for_invited(spark):
    # made-up candidates for the test
    rows = spark.createDataFrame([
        (1, "ml engineer", "ann_lee_cv.pdf", "Ann Lee\n", "ann@ex.example", 80.456, "invite"),
        (2, "ml engineer", "b.pdf", "Bob Stone\n", None, 90.0, "no_contact")],
        "doc_id int, role string, file_name string, text string, email string, "
        "score double, status string")
    out = r.outbox(rows).collect()
    assert len(out) == 1
    o = out[0]
    assert o.recipient == "ann@ex.example" and "ml engineer" in o.subject
    for body in (o.text, o.html):
        assert "Ann Lee" in body and "80.46" in body


def test_name_prefers_the_line_that_the_file_repeats(spark):
    # made-up résumé heads for the test
    df = spark.createDataFrame([
        (1, "Blue Harbour Studio\nMary-Ann O'Neil\n", "oneil_mary_cv.pdf"),
        (2, "Machine Learning\ncall me\n", "cv.pdf"), (3, "Data Python\nBo Li", None)],
        "doc_id int, text string, file_name string")
    got = {x.doc_id: x.n for x in df.select("doc_id", docs.candidate_name(
        F.col("text"), F.col("file_name")).alias("n")).collect()}
    assert got[1].startswith("Mary") and got[2] == "cv" and got[3] == "Bo Li"


def test_match_score_rewards_covered_terms(spark):
    df = spark.createDataFrame([("python sql rust", "needs Python and SQL"), ("python", "needs Python and SQL"),
                                ("python", "no known term")], "t string, d string")
    got = [x.m for x in df.select(matching.match_score(
        F.lit(0.5), F.lit(0.5), F.lit(0.5), F.col("t"), F.col("d")).alias("m")).collect()]
    assert [(m.score, m.base, m.bonus) for m in got] == [(65.0, 50.0, 15.0), (57.5, 50.0, 7.5), (50.0, 50.0, 0.0)]


def test_only_one_carriage_return_goes(spark):
    df = spark.createDataFrame([(1, "a\r\r\nb\r\n")], "doc_id int, text string")
    assert [x.line for x in docs.text_lines(df).orderBy("line_no").collect()] == ["a\r", "b"]


def test_resume_dedup_ignores_blank(spark):
    df = spark.createDataFrame([(1, "a\r\nb"), (2, "a\nb"), (3, "  "), (4, "  "), (5, "c")],
                               "doc_id int, text string")
    got = sorted(tuple(x) for x in docs.exact_copy_groups(df).collect())
    assert got == [(1, 1, 2), (2, 1, 2)]


def test_entity_table_labels(spark, root):
    out = r.entity_table(spark, root).collect()
    assert out and {x.label for x in out} <= {"PERSON", "ORGANIZATION"}
    assert all(round(x.score, 4) == x.score for x in out)
