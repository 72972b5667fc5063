"""Recruiting jobs: résumé extraction, role matching, shortlisting,
retrieval and interview scoring over ``resumes``, ``job_roles`` and
``interview_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import word_tokens
from quarry.operators import documents as docs
from quarry.operators import matching, vectors
from quarry.operators.inference import (EMBEDDING, ENTITIES, batch_infer, hashing_embedder,
                                        name_tagger)
from quarry.operators.prep import split_label
from quarry.session import staged, work_path
from quarry.sources import files
from quarry.sources.tables import Tables

DEFAULT_ROLE = "data scientist"
SHORTLIST_THRESHOLD = 75.0
VOCAB_MIN_COUNT = 2
VOCAB_MAX_SIZE = 20000
PAD_LENGTH = 200


def _resumes(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).resumes


# ------------------------------------------------------------------ extraction

def question_bank_explode(spark: SparkSession, root: str) -> DataFrame:
    return matching.question_bank(Tables(spark, root).job_roles).select(
        "role", "question_index", "question", "answer", "keywords")


def resume_lines(spark: SparkSession, root: str) -> DataFrame:
    return docs.text_lines(_resumes(spark, root))


def resume_dedup(spark: SparkSession, root: str) -> DataFrame:
    return docs.exact_copy_groups(_resumes(spark, root))


def text_tokenize(spark: SparkSession, root: str) -> DataFrame:
    return docs.tokenize(_resumes(spark, root))


def text_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return docs.token_frequencies(_resumes(spark, root))


def text_statistics(spark: SparkSession, root: str) -> DataFrame:
    return docs.text_statistics(_resumes(spark, root), "python")


def doc_normalize(spark: SparkSession, root: str) -> DataFrame:
    return _resumes(spark, root).select("doc_id", docs.normalize_text(F.col("text"))
                                        .alias("text"))


def doc_contacts(spark: SparkSession, root: str) -> DataFrame:
    email, phone = docs.contacts(F.col("text"))
    return _resumes(spark, root).select("doc_id", email.alias("email"), phone.alias("phone"))


def doc_name(spark: SparkSession, root: str) -> DataFrame:
    return _resumes(spark, root).select(
        "doc_id", docs.candidate_name(F.col("text"), F.col("file_name")).alias("name"))


def doc_sections(spark: SparkSession, root: str) -> DataFrame:
    return docs.sections(_resumes(spark, root))


def doc_skills(spark: SparkSession, root: str) -> DataFrame:
    return _resumes(spark, root).select("doc_id", docs.skills(F.col("text")).alias("skills"))


def doc_qualifications(spark: SparkSession, root: str) -> DataFrame:
    return _resumes(spark, root).select("doc_id",
                                        docs.degrees(F.col("text")).alias("degrees"))


def doc_parse(spark: SparkSession, root: str) -> DataFrame:
    return docs.parse_documents(_resumes(spark, root))


# ------------------------------------------------------------------ matching

def targets(spark: SparkSession, root: str, source: str = "resumes") -> DataFrame:
    """Each document of ``source`` with its role (default for unknown roles) and description."""
    t = Tables(spark, root)
    return matching.attach_targets(getattr(t, source), t.job_roles, "target_role", "role", DEFAULT_ROLE)


def target_lookup(spark: SparkSession, root: str) -> DataFrame:
    return targets(spark, root).select("doc_id", "role", "description")


def tfidf_pair_similarity(spark: SparkSession, root: str) -> DataFrame:
    return matching.pair_tfidf_similarity(targets(spark, root), "doc_id", "text", "description")


def keyword_jaccard(spark: SparkSession, root: str) -> DataFrame:
    return targets(spark, root).select(
        "doc_id", matching.keyword_jaccard(F.col("text"), F.col("description")).alias("jaccard"))


def match_scores(spark: SparkSession, root: str, source: str = "resumes") -> DataFrame:
    """Per résumé: the three similarities to its role and the weighted score.

    Embeddings come from :func:`batch_infer` with the hashing embedder; the
    role descriptions are embedded once (there are few) and joined, not
    re-embedded per résumé.
    """
    pairs = targets(spark, root, source)
    tfidf = matching.pair_tfidf_similarity(pairs, "doc_id", "text", "description")
    roles = (pairs.select("role", "description").distinct()
             .withColumn("role_vec", batch_infer(F.col("description"), hashing_embedder,
                                                 EMBEDDING, "hashing-embedder"))
             .select("role", "role_vec"))
    scored = (pairs.withColumn("doc_vec", batch_infer(F.col("text"), hashing_embedder,
                                                      EMBEDDING, "hashing-embedder"))
              .join(roles, "role", "left")
              .join(tfidf, "doc_id", "left")
              .withColumn("embedding_cosine", F.coalesce(
                  matching.cosine(F.col("doc_vec"), F.col("role_vec")), F.lit(0.0)))
              .withColumn("jaccard", matching.keyword_jaccard(F.col("text"),
                                                              F.col("description"))))
    m = matching.match_score(F.col("similarity"), F.col("embedding_cosine"), F.col("jaccard"),
                             F.col("text"), F.col("description"))
    return scored.select("doc_id", "role", m["score"].alias("score"),
                         F.round("similarity", 4).alias("tfidf"),
                         F.round("embedding_cosine", 4).alias("embedding"),
                         F.round("jaccard", 4).alias("keyword"), m["base"].alias("base"),
                         m["bonus"].alias("bonus"))


def match_score(spark: SparkSession, root: str) -> DataFrame:
    return match_scores(spark, root)


def shortlist_table(spark: SparkSession, root: str, source: str = "resumes") -> DataFrame:
    scores = match_scores(spark, root, source)
    email, _ = docs.contacts(F.col("text"))
    r = getattr(Tables(spark, root), source).select("doc_id", "file_name", "text", email.alias("email"))
    joined = scores.join(r, "doc_id")
    return joined.select("doc_id", "role", "file_name", "text", "email",
                         F.round("score", 2).alias("score"),
                         (F.round("score", 2) >= SHORTLIST_THRESHOLD).alias("passed"),
                         matching.shortlist_status(F.round("score", 2), F.col("email"),
                                                   SHORTLIST_THRESHOLD).alias("status"))


def shortlist(spark: SparkSession, root: str) -> DataFrame:
    return shortlist_table(spark, root).select("doc_id", "score", "passed", "status")


def outbox(shortlisted: DataFrame) -> DataFrame:
    invited = shortlisted.where(F.col("status") == "invite")
    name = docs.candidate_name(F.col("text"), F.col("file_name"))
    subject, text, html = matching.invitation(name, F.col("role"), F.col("score"))
    return invited.select("doc_id", F.col("email").alias("recipient"), subject.alias("subject"),
                          text.alias("text"), html.alias("html"))


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Render invitations to the authors of résumés and applications and write
    them to an outbox table; nothing is sent."""
    resumes, applications = (
        outbox(shortlist_table(spark, root, source)).select(F.lit(source).alias("source"), "*")
        for source in ("resumes", "applications"))
    path = files.table_sink(resumes.union(applications), work_path(spark, "outbox"))
    return spark.read.parquet(path)


def resume_screening(spark: SparkSession, root: str) -> DataFrame:
    """Parse, match, shortlist and write the invitation outbox in one job."""
    shortlisted = staged(shortlist_table(spark, root), "shortlisted")  # both outputs need the scores
    files.table_sink(outbox(shortlisted), work_path(spark, "screening-outbox"))
    parsed = docs.parse_documents(_resumes(spark, root)).select(
        "doc_id", "name", "phone", "skills", "degrees", "error")
    return (shortlisted.select("doc_id", "role", "email", "score", "passed", "status")
            .join(parsed, "doc_id", "left"))


# ------------------------------------------------------------------ retrieval

def chunk_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    return docs.paragraphs(_resumes(spark, root))


def _normalized_embeddings(spark: SparkSession, root: str) -> DataFrame:
    e = Tables(spark, root).embeddings
    return e.select("vec_id", vectors.l2_normalize(F.col("embedding")).alias("embedding"),
                    "label")


def vector_index(spark: SparkSession, root: str) -> DataFrame:
    """L2-normalize every embedding and write the index table."""
    path = files.table_sink(_normalized_embeddings(spark, root), work_path(spark, "vec-index"))
    return spark.read.parquet(path)


def vector_top_k(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Exact k nearest indexed vectors for every embedding; rows without a
    vector take part on neither side."""
    index = (vector_index(spark, root).where(F.col("embedding").isNotNull())
             .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec")))
    queries = (_normalized_embeddings(spark, root).where(F.col("embedding").isNotNull())
               .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec")))
    return vectors.exact_top_k(queries, index, k)


def context_assemble(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per résumé, answer three questions from its facts and retrieved text.

    Paragraph chunks are embedded and ranked against the role description
    (the retrieval query); the k best form the context.  Fact questions
    (score, name) are answered from the profile; the open question gets the
    assembled context with the latest interview outcome.
    """
    t = Tables(spark, root)
    chunks = docs.paragraphs(t.resumes).withColumn(
        "vec", batch_infer(F.col("chunk"), hashing_embedder, EMBEDDING, "hashing-embedder"))
    pairs = targets(spark, root).select("doc_id", "role", "description", "file_name", "text")
    query = pairs.select("doc_id", batch_infer(F.col("description"), hashing_embedder,
                                               EMBEDDING, "hashing-embedder").alias("qvec"))
    ranked = (chunks.join(query, "doc_id")
              .withColumn("sim", matching.cosine(F.col("vec"), F.col("qvec"))))
    top = (ranked.groupBy("doc_id")
           .agg(F.slice(F.sort_array(F.collect_list(
               F.struct((-F.col("sim")).alias("neg"), "chunk_no", "chunk"))), 1, k)
               .alias("_top"))
           .select("doc_id", F.array_join(F.col("_top.chunk"), "\n---\n").alias("context")))
    scores = match_scores(spark, root).select("doc_id", "score")
    ev = t.interview_events
    sessions = (ev.where(F.col("kind") == "start").groupBy("session_id")
                .agg(F.min("doc_id").alias("doc_id"), F.min("ts").alias("started")))
    bank = matching.question_bank(t.job_roles)
    outcomes = matching.session_outcomes(matching.answer_scores(ev, bank), ev, bank)
    interview = (sessions.join(outcomes, "session_id")
                 .groupBy("doc_id").agg(F.max(F.struct("started", "session_id", "outcome")).alias("_o"))
                 .select("doc_id", F.col("_o.outcome").alias("interview_outcome")))
    name = docs.candidate_name(F.col("text"), F.col("file_name"))
    facts = (pairs.select("doc_id", "role", name.alias("name"))
             .join(scores, "doc_id", "left").join(top, "doc_id", "left")
             .join(interview, "doc_id", "left"))
    profile = F.format_string("Candidate: %s. Role: %s. Score: %s. Interview: %s.",
                              F.col("name"), F.col("role"), F.format_number("score", 2),
                              F.coalesce(F.col("interview_outcome"), F.lit("none")))
    questions = F.array(
        F.struct(F.lit("score").alias("kind"), F.lit("What is the candidate's score?")
                 .alias("question"),
                 F.format_number("score", 2).alias("answer")),
        F.struct(F.lit("name").alias("kind"), F.lit("What is the candidate's name?")
                 .alias("question"), F.col("name").alias("answer")),
        F.struct(F.lit("open").alias("kind"),
                 F.lit("Summarize the candidate's experience for the role.").alias("question"),
                 F.lit(None).cast("string").alias("answer")))
    return (facts.select("doc_id", profile.alias("profile"), "context",
                         F.explode(questions).alias("q"))
            .select("doc_id", F.col("q.kind").alias("kind"), F.col("q.question").alias("question"),
                    F.when(F.col("q.kind") == "open",
                           F.concat_ws("\n\n", F.col("profile"), F.col("context")))
                    .otherwise(F.col("q.answer")).alias("answer"),
                    (F.col("q.kind") != "open").alias("answered_from_facts")))


# ------------------------------------------------------------------ interviews

def answer_score(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return matching.answer_scores(t.interview_events, matching.question_bank(t.job_roles)).select(
        "event_id", "session_id", "question_index", "score", "passed")


def session_outcome(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bank = matching.question_bank(t.job_roles)
    scored = matching.answer_scores(t.interview_events, bank)
    return matching.session_outcomes(scored, t.interview_events, bank)


# ------------------------------------------------------------------ models on text

def batch_embed(spark: SparkSession, root: str) -> DataFrame:
    """Embed every résumé with a model loaded once per worker; blank texts
    get NULL."""
    r = _resumes(spark, root)
    return r.select("doc_id", batch_infer(F.col("text"), hashing_embedder, EMBEDDING,
                                          "hashing-embedder").alias("embedding"))


def entity_table(spark: SparkSession, root: str) -> DataFrame:
    """Person and organization names tagged by a name tagger, one row per
    entity, with the confidence rounded to 4 places."""
    r = _resumes(spark, root)
    tagged = r.select("doc_id", batch_infer(F.col("text"), name_tagger, ENTITIES,
                                            "name-tagger").alias("ents"))
    ents = tagged.select("doc_id", F.posexplode("ents").alias("entity_no", "e"))
    label = F.upper(F.col("e.label"))
    norm = (F.when(label.startswith("PER"), "PERSON")
            .when(label.startswith("ORG"), "ORGANIZATION"))
    return (ents.select("doc_id", F.col("entity_no").cast("int"), F.col("e.text").alias("entity"),
                        norm.alias("label"), F.round(F.col("e.score"), 4).alias("score"))
            .where(F.col("label").isNotNull()))


def training_docs(df: DataFrame, seed: int = 42) -> DataFrame:
    return df.where(split_label(F.col("doc_id"), 0.2, seed) == "train")


def vocabulary(tokens: DataFrame, min_count: int = VOCAB_MIN_COUNT,
               max_size: int = VOCAB_MAX_SIZE) -> DataFrame:
    """``(token, id, count)``: '<pad>' 0, '<unk>' 1, then tokens with at least
    ``min_count`` occurrences by count descending, token ascending.  The cap
    makes the numbered table bounded, so numbering it in one partition is
    safe."""
    counts = (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
              .where(F.col("count") >= min_count)
              .orderBy(F.col("count").desc(), F.col("token")).limit(max_size))
    numbered = counts.select("token", (F.row_number().over(
        Window.orderBy(F.col("count").desc(), F.col("token"))) + 1).cast("int").alias("id"),
        F.col("count").cast("bigint"))
    spark = tokens.sparkSession
    specials = spark.createDataFrame([("<pad>", 0, 0), ("<unk>", 1, 0)],
                                     "token string, id int, count bigint")
    return specials.unionByName(numbered)


def _lower_tokens(df: DataFrame) -> DataFrame:
    return df.select("doc_id", F.posexplode(word_tokens(F.lower(F.col("text"))))
                     .alias("pos", "token"))


def text_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary(_lower_tokens(training_docs(_resumes(spark, root))))


def encode_pad(df: DataFrame, vocab: DataFrame, length: int = PAD_LENGTH) -> DataFrame:
    """The first ``length`` token ids of each document (unknown = 1), padded
    on the right with 0.  Only the first ``length`` tokens are exploded, so
    the vocabulary join sees at most ``length`` rows per document."""
    toks = df.select("doc_id", F.slice(word_tokens(F.lower(F.col("text"))), 1, length)
                     .alias("toks"))
    exploded = toks.select("doc_id", F.posexplode_outer("toks").alias("pos", "token"))
    ids = exploded.join(vocab.select("token", "id"), "token", "left").select(
        "doc_id", "pos", F.when(F.col("token").isNull(), None)
        .otherwise(F.coalesce("id", F.lit(1))).alias("id"))
    per_doc = ids.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(),
                                           F.struct("pos", "id")))).alias("_p"))
    real = F.col("_p.id")
    return per_doc.select("doc_id", F.concat(real, F.array_repeat(
        F.lit(0), F.lit(length) - F.size(real))).cast("array<int>").alias("ids"),
        F.size(real).cast("int").alias("n_real"))


def text_encode_pad(spark: SparkSession, root: str) -> DataFrame:
    r = _resumes(spark, root)
    return encode_pad(r, text_vocabulary(spark, root))
