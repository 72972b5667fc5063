"""From résumé to interview result: the funnel, missing keywords and answer sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import norm_key
from quarry.operators import matching
from quarry.operators.documents import contacts
from quarry.operators.relational import merge_map_rows
from quarry.plans.recruiting import session_outcome, targets
from quarry.sources.tables import Tables

# A keyword counts where none of these stands next to it.
WORD_CHARACTER = r"[\p{L}\p{Nd}+#]"


def hiring_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per role, how many résumés were uploaded, reachable, interviewed, finished and selected."""
    t = Tables(spark, root)
    starts = t.interview_events.where("kind = 'start'").select("session_id", "doc_id").distinct()
    ended = t.interview_events.where("kind = 'finish'").select("session_id").distinct().withColumn("ended", F.lit(1))
    chosen = session_outcome(spark, root).where("outcome = 'selected'").select("session_id", F.lit(1).alias("chosen"))
    per_doc = (starts.join(ended, "session_id", "left").join(chosen, "session_id", "left").groupBy("doc_id").agg(
        F.lit(1).alias("interviewed"), F.max("ended").alias("finished"),
        F.max(F.col("ended") * F.col("chosen")).alias("selected")))
    email = contacts(F.col("text"))[0].isNotNull().cast("int").alias("reachable")
    docs = targets(spark, root).select("doc_id", "role", email).join(per_doc, "doc_id", "left")
    counts = docs.groupBy("role").agg(
        F.count(F.lit(1)).alias("resumes"), F.sum("reachable").alias("reachable"),
        F.sum("interviewed").alias("interviewed"), F.sum("finished").alias("finished"),
        F.sum(F.col("selected") * F.col("reachable")).alias("selected"))
    roles = t.job_roles.select(norm_key(F.col("role")).alias("role")).union(counts.select("role")).distinct()
    names = ("resumes", "reachable", "interviewed", "finished", "selected")
    return roles.join(counts, "role", "left").select(
        "role", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names])


def _starts(events: DataFrame) -> DataFrame:
    """Role and résumé of each session's earliest start event."""
    first = F.min_by(F.struct(norm_key(F.col("role")).alias("role"), "doc_id"), F.struct("ts", "event_id"))
    return events.where("kind = 'start'").groupBy("session_id").agg(first.alias("s")).select("session_id", "s.*")


def _events(t: Tables) -> DataFrame:
    return matching.first_delivery(t.interview_events, [
        "session_id", "kind", "ts", "role", "doc_id", "question_index", "transcript"])


def keyword_gaps(spark: SparkSession, root: str) -> DataFrame:
    """For each keyword that a question expects, how many of its answers mention it."""
    t = Tables(spark, root)
    keyword = F.explode(F.array_distinct(F.filter(F.transform("q.keywords", norm_key), lambda k: k != "")))
    expected = (t.job_roles.select("role", F.posexplode("questions").alias("question_index", "q"))
                .select("role", norm_key(F.col("role")).alias("_role"), "question_index", keyword.alias("keyword"))
                .distinct())
    events = _events(t)
    answers = (events.where("kind = 'answer'").select("session_id", "question_index", "transcript")
               .join(_starts(events), "session_id").select(F.col("role").alias("_role"), "question_index", "transcript"))
    quoted = F.concat(F.lit(r"\Q"), F.replace("keyword", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), quoted, F.lit(f"(?!{WORD_CHARACTER})"))
    mentioned = F.coalesce(F.regexp_like(F.lower("transcript"), pattern), F.lit(False))
    asked = (answers.join(expected, ["_role", "question_index"]).groupBy("role", "question_index", "keyword")
             .agg(F.count(F.lit(1)).alias("answers"), F.count_if(mentioned).alias("mentions")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("answers", "mentions")]
    return (expected.drop("_role").join(asked, ["role", "question_index", "keyword"], "left")
            .select("role", "question_index", "keyword", *counts)
            .withColumn("share", F.try_divide("mentions", "answers")))


def answer_sheets(spark: SparkSession, root: str) -> DataFrame:
    """One sheet per candidate and role: the latest answer to each question, and those still open.

    Each answer is a map from question to transcript; the maps of all the
    candidate's interviews for the role are merged and the latest answer wins.
    """
    t = Tables(spark, root)
    events = _events(t)
    starts = _starts(events).dropna(subset=["role", "doc_id"])
    questions = t.job_roles.groupBy(norm_key(F.col("role")).alias("role")).agg(
        F.max(F.size("questions")).alias("_max")).select("role", F.greatest("_max", F.lit(0)).alias("n"))
    sheets = (starts.groupBy("doc_id", "role").agg(F.count(F.lit(1)).alias("sessions"))
              .join(questions, "role", "left").withColumn("n", F.coalesce("n", F.lit(0))))
    answer = F.create_map("question_index", "transcript").alias("answer")
    given = (events.where("kind = 'answer' AND question_index IS NOT NULL")
             .join(starts.withColumnsRenamed({"role": "_role", "doc_id": "_doc"}), "session_id")
             .select(F.col("_doc").alias("doc_id"), F.col("_role").alias("role"), "ts", "event_id", answer))
    merged = merge_map_rows(given, ["doc_id", "role"], "answer", ["ts", "event_id"])
    numbers = F.when(F.col("n") > 0, F.sequence(F.lit(0), F.col("n") - 1)).otherwise(F.array().cast("array<int>"))
    has = F.coalesce(F.map_keys("merged"), F.array().cast("array<int>"))
    answers = F.transform(F.array_intersect("numbers", has), lambda i: F.struct(
        i.alias("question_index"), F.element_at("merged", i).alias("transcript")))
    return (sheets.join(merged, ["doc_id", "role"], "left").withColumn("numbers", numbers)
            .select("doc_id", "role", "sessions", answers.alias("answers"),
                    F.array_except("numbers", has).alias("open_questions")))
