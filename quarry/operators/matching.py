"""Matching documents to targets, shortlisting, retrieval and answer scoring.

Each document is paired with one target (its role description).  Targets are
a small dimension table; the per-pair work (term counts, similarities) runs
keyed by ``doc_id`` so documents spread over the whole cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import contains_any, evaluated_once, norm_key, strip_accents

# Stop words removed before TF-IDF terms are formed.
TFIDF_STOP_WORDS = ("a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in",
                    "is", "it", "of", "on", "or", "the", "to", "we", "with", "you")

# Technical terms whose presence (as lower-case substrings) defines the
# keyword overlap between a document and its target.
KEYWORD_TERMS = (
    "python", "sql", "java", "javascript", "c++", "c#", "docker", "kubernetes", "spark",
    "aws", "azure", "react", "node", "tensorflow", "pytorch", "pandas", "numpy", "git",
    "linux", "excel", "tableau", "go", "rust", "scala", "airflow", "kafka", "flask",
    "django", "html", "css", "machine learning", "deep learning", "nlp", "statistics",
    "testing",
)

# Weights of the three similarities in the base score.
WEIGHT_TFIDF, WEIGHT_EMBED, WEIGHT_KEYWORD = 0.3, 0.4, 0.3
BONUS_CAP = 15.0


def attach_targets(docs: DataFrame, targets: DataFrame, doc_key: str, target_key: str,
                   default_target: str) -> DataFrame:
    """Each document with its target's key and description; keys compare
    trimmed and lower-cased, and an unknown or NULL key takes the default.

    The targets table is a fixed dimension; the join leaves the choice of
    broadcast to adaptive execution, which measures its real size.
    """
    t = (targets.select(norm_key(F.col(target_key)).alias("_k"), F.col("description"))
         .groupBy("_k").agg(F.min("description").alias("description")))
    known = t.select(F.col("_k").alias("_known"))
    d = docs.withColumn("_k0", norm_key(F.col(doc_key)))
    d = (d.join(known, d["_k0"] == known["_known"], "left")
         .withColumn("role", F.when(F.col("_known").isNotNull(), F.col("_k0"))
                     .otherwise(F.lit(default_target)))
         .drop("_k0", "_known"))
    return d.join(t, d["role"] == t["_k"], "left").drop("_k")


def _tfidf_terms(text: Column, stop_words: Sequence[str]) -> Column:
    """Unigrams and adjacent bigrams of lower-cased, accent-stripped text;
    tokens are runs of 2+ word characters, stop words removed first."""
    toks = F.regexp_extract_all(strip_accents(F.lower(text)), F.lit(r"(?U)\b\w\w+\b"), 0)
    stop = F.array(*[F.lit(w) for w in stop_words])
    toks = F.filter(toks, lambda w: ~F.array_contains(stop, w))

    def with_bigrams(words: Column) -> Column:
        n = F.size(words)
        bigrams = F.when(n >= 2, F.zip_with(F.slice(words, 1, n - 1), F.slice(words, 2, n - 1),
                                            lambda a, b: F.concat_ws(" ", a, b))) \
            .otherwise(F.array().cast("array<string>"))
        return F.concat(words, bigrams)

    return evaluated_once(toks, with_bigrams)


def pair_tfidf_similarity(pairs: DataFrame, key: str, left: str, right: str,
                          stop_words: Sequence[str] = TFIDF_STOP_WORDS,
                          max_features: int = 5000) -> DataFrame:
    """Cosine of TF-IDF vectors fitted on each pair alone.

    With two documents the smoothed IDF is 1 for a term both hold and
    ``1 + ln 1.5`` otherwise, so one aggregation per (pair, term) gives the
    dot product and both norms.  Terms beyond ``max_features`` (by combined
    count, ties by term) are dropped per pair.
    """
    c = 1.0 + math.log(1.5)
    sides = pairs.select(key, F.explode(_tfidf_terms(F.col(left), stop_words)).alias("term"),
                         F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        pairs.select(key, F.explode(_tfidf_terms(F.col(right), stop_words)).alias("term"),
                     F.lit(0).alias("a"), F.lit(1).alias("b")))
    counts = sides.groupBy(key, "term").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy(
        (F.col("a") + F.col("b")).desc(), F.col("term")))
    kept = counts.withColumn("_r", rank).where(F.col("_r") <= max_features)
    shared = (F.col("a") > 0) & (F.col("b") > 0)
    idf = F.when(shared, F.lit(1.0)).otherwise(F.lit(c))
    sums = kept.groupBy(key).agg(
        F.sum(F.col("a") * F.col("b")).cast("double").alias("dot"),
        F.sum(F.pow(F.col("a") * idf, 2)).alias("na"),
        F.sum(F.pow(F.col("b") * idf, 2)).alias("nb"))
    sim = F.when((F.col("na") > 0) & (F.col("nb") > 0),
                 F.col("dot") / (F.sqrt("na") * F.sqrt("nb"))).otherwise(F.lit(0.0))
    return pairs.select(key).join(sums, key, "left").select(
        key, F.coalesce(sim, F.lit(0.0)).alias("similarity"))


def keyword_jaccard(left: Column, right: Column,
                    terms: Sequence[str] = KEYWORD_TERMS) -> Column:
    """|terms in both| / |terms in either|, terms found as lower-case
    substrings; 0 when ``right`` (the target) holds none."""
    found = F.struct(contains_any(F.lower(left), terms).alias("a"), contains_any(F.lower(right), terms).alias("b"))

    def index(f: Column) -> Column:
        union = F.size(F.array_union(f["a"], f["b"]))
        return F.when(F.size(f["b"]) == 0, F.lit(0.0)).otherwise(
            F.size(F.array_intersect(f["a"], f["b"])) / union.cast("double"))

    return evaluated_once(found, index)


def dot(u: Column, v: Column) -> Column:
    return F.aggregate(F.zip_with(u, v, lambda a, b: a.cast("double") * b.cast("double")),
                       F.lit(0.0), lambda s, x: s + x)


def norm(u: Column) -> Column:
    return F.sqrt(F.aggregate(u, F.lit(0.0), lambda s, x: s + x.cast("double") * x))


def cosine(u: Column, v: Column, eps: float = 0.0) -> Column:
    """u·v / (|u||v| + eps); with eps = 0 a zero vector gives 0; a NULL
    vector gives NULL."""
    den = norm(u) * norm(v) + F.lit(eps)
    return F.when(den > 0, dot(u, v) / den).when(den.isNotNull(), F.lit(0.0))


def bonus(text: Column, description: Column, terms: Sequence[str] = KEYWORD_TERMS) -> Column:
    """``BONUS_CAP`` times the share of the role's known terms that the text
    covers.  Unlike the Jaccard index it doesn't hold further skills against a
    candidate; a role without known terms gives no bonus."""
    asked = contains_any(F.lower(description), terms)
    covered = F.array_intersect(asked, contains_any(F.lower(text), terms))
    return F.when(F.size(asked) > 0, BONUS_CAP * F.size(covered) / F.size(asked)).otherwise(F.lit(0.0))


def match_score(tfidf: Column, embed: Column, jaccard: Column, text: Column,
                description: Column) -> Column:
    """``struct(score, base, bonus)``: base = 100·(0.3·tfidf + 0.4·embed +
    0.3·jaccard); score = min(100, base + bonus), rounded to 2 places."""
    base = 100.0 * (WEIGHT_TFIDF * tfidf + WEIGHT_EMBED * embed + WEIGHT_KEYWORD * jaccard)
    b = bonus(text, description)
    return F.struct(F.round(F.least(base + b, F.lit(100.0)), 2).alias("score"),
                    F.round(base, 2).alias("base"), F.round(b, 2).alias("bonus"))


def shortlist_status(score: Column, email: Column, threshold: float = 75.0) -> Column:
    passed = score >= threshold
    return (F.when(passed & email.isNotNull(), "invite")
            .when(passed, "no_contact").otherwise("rejected"))


def _escape_html(col: Column) -> Column:
    out = col
    for ch, rep in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return out


def invitation(name: Column, role: Column, score: Column) -> tuple[Column, Column, Column]:
    """(subject, plain text, HTML) of an interview invitation."""
    s = F.format_number(score, 2)
    subject = F.concat(F.lit("Interview invitation: "), role)
    text = F.format_string(
        "Dear %s,\n\nThank you for applying for the %s position. Your profile scored %s "
        "against the role, and we would like to invite you to an interview.\n\n"
        "Kind regards,\nThe hiring team", name, role, s)
    html = F.format_string(
        "<p>Dear %s,</p><p>Thank you for applying for the <b>%s</b> position. Your profile "
        "scored <b>%s</b> against the role, and we would like to invite you to an "
        "interview.</p><p>Kind regards,<br>The hiring team</p>",
        _escape_html(name), _escape_html(role), s)
    return subject, text, html


def question_bank(roles: DataFrame) -> DataFrame:
    """One row per question of each role, indexed from 0; roles normalized."""
    return (roles.select(norm_key(F.col("role")).alias("role"),
                         F.posexplode("questions").alias("question_index", "q"))
            .select("role", F.col("question_index").cast("int"),
                    F.col("q.question").alias("question"), F.col("q.answer").alias("answer"),
                    F.col("q.keywords").alias("keywords"),
                    F.col("q.answer_vec").alias("answer_vec"),
                    F.col("q.keyword_vecs").alias("keyword_vecs")))


def session_roles(events: DataFrame) -> DataFrame:
    """``(session_id, role)`` from each session's start event."""
    return (events.where(F.col("kind") == "start")
            .groupBy("session_id").agg(F.min(norm_key(F.col("role"))).alias("role")))


def first_delivery(events: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ``event_id``: the copy that arrived first (ties broken by
    the remaining fields).  A partial aggregate, so repeats collapse on the
    map side."""
    best = F.min(F.struct("received_at", *cols)).alias("_e")
    return events.groupBy("event_id").agg(best).select(
        "event_id", *[F.col(f"_e.{c}").alias(c) for c in cols])


def answer_scores(events: DataFrame, bank: DataFrame, threshold: float = 0.6,
                  eps: float = 1e-8) -> DataFrame:
    """Score each answer against the model answer and its keywords.

    score = (cos(answer, model answer) + mean cos(answer, keyword)) / 2, the
    keyword term being 1 for a question without keywords.  Re-delivered
    events (same ``event_id``) count once; answers of unknown sessions or
    out-of-range questions drop.
    """
    answers = first_delivery(events.where(F.col("kind") == "answer"),
                             ["session_id", "question_index", "ts", "answer_vec"])
    roles = session_roles(events)
    joined = (answers.join(roles, "session_id")
              .join(bank.select("role", "question_index", F.col("answer_vec").alias("model_vec"),
                                "keyword_vecs"), ["role", "question_index"]))
    a = F.col("answer_vec")
    kws = F.coalesce(F.col("keyword_vecs"), F.array().cast("array<array<float>>"))
    kcos = F.transform(kws, lambda kv: cosine(a, kv, eps))
    k = F.when(F.size(kws) == 0, F.lit(1.0)).otherwise(
        F.aggregate(kcos, F.lit(0.0), lambda s, x: s + x) / F.size(kws))
    score = (cosine(a, F.col("model_vec"), eps) + k) / 2.0
    return joined.select("event_id", "session_id", "role", "question_index", "ts",
                         score.alias("score")).withColumn("passed", F.col("score") >= threshold)


def session_outcomes(scored: DataFrame, events: DataFrame, bank: DataFrame,
                     ratio: float = 0.6) -> DataFrame:
    """Per started session: passing questions (latest answer per question),
    their share of the role's bank size (at least 1) and the outcome."""
    latest = (scored.groupBy("session_id", "question_index")
              .agg(F.max(F.struct("ts", "event_id", "passed")).alias("_l")))
    passed = latest.groupBy("session_id").agg(
        F.count_if(F.col("_l.passed")).cast("int").alias("passed"))
    sizes = bank.groupBy("role").agg(F.count(F.lit(1)).alias("_size"))
    out = (session_roles(events).join(passed, "session_id", "left")
           .join(sizes, "role", "left")
           .select("session_id", "role", F.coalesce("passed", F.lit(0)).alias("passed"),
                   F.coalesce("_size", F.lit(0)).alias("_size")))
    r = F.col("passed") / F.greatest(F.col("_size"), F.lit(1)).cast("double")
    return out.select("session_id", "role", "passed", r.alias("ratio"),
                      F.when(r >= ratio, "selected").otherwise("rejected").alias("outcome"))
