"""License scan with ordered signature rules, in DataFrame functions only.

A rule's regular expression is tried only on texts that hold one of the
rule's keywords.  Each match is an interval of the text; an interval that lies
inside another one is dropped, and of equal intervals the rule of higher priority
wins, so "CC BY-NC 4.0" isn't also reported as "CC BY".  Three base phrases
are located by word position as well, whatever the rules find.

Everything happens within the row: no shuffle, and repeated or null ids are
of no concern.  Null counts as the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import LOWER, UPPER, let, read_table
from quarry.llm.license_rules import Rule, rules

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of text with A-Z lower-cased
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
BASE_KEYWORDS = {"cc", "general", "reserved"}  # every text with a base phrase holds one of them
SPANS = "array<struct<start:int,stop:int,rank:int>>"


def phrase_places(words: Column, phrase: str) -> Column:
    """Positions (from 0) at which the words of ``phrase`` stand in a row."""
    first, *rest = phrase.split()

    def here(word: Column, i: Column) -> Column:
        found = word == first
        for k, other in enumerate(rest, 1):
            found = found & F.coalesce(F.get(words, i + k) == other, F.lit(False))
        return found

    return F.filter(F.transform(words, lambda w, i: F.when(here(w, i), i)), lambda i: i.isNotNull())


def rule_spans(text: Column, pattern: Column, rank: Column) -> Column:
    """Intervals of ``text`` that ``pattern`` matches, in code points."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(acc: Column, pair: Column) -> Column:
        at = acc["at"] + F.length(pair["0"])
        stop = at + F.length(pair["1"])
        return F.struct(stop.alias("at"), F.concat(acc["spans"], F.array(F.struct(
            at.alias("start"), stop.alias("stop"), rank.alias("rank")))).alias("spans"))

    pairs = let(found, lambda f: F.arrays_zip(F.slice(between, F.lit(1), F.size(f)).alias("0"), f.alias("1")))
    return F.aggregate(pairs, start, add, lambda acc: acc["spans"])


def outermost(spans: Column) -> Column:
    """Spans that no other span contains; of equal ones the lowest rank.

    Sorted by start and, from the same start, longest first, a span lies
    inside an earlier one exactly if it ends no later than the furthest end
    so far.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["stop"]).alias("back"), s["rank"].alias("rank"))))
    start = F.struct(F.lit(0).alias("reach"), F.array().cast("array<int>").alias("ranks"))
    return F.aggregate(ordered, start, lambda acc, s: F.when(-s["back"] > acc["reach"], F.struct(
        (-s["back"]).alias("reach"), F.array_append(acc["ranks"], s["rank"]).alias("ranks"))).otherwise(acc),
        lambda acc: F.array_distinct(acc["ranks"]))


def _literal(found: list[Rule]) -> Column:
    return F.array(*[F.struct(F.array(*[F.lit(k) for k in r.keywords]).alias("keywords"), F.lit(r.pattern).alias("pattern"),
                              F.lit(i).alias("rank")) for i, r in enumerate(found)])


def scan(docs: DataFrame, found: list[Rule] | None = None) -> DataFrame:
    """One row per document: words, base phrases and the labels of its licenses.

    ``score`` is the certainty of the surest detection, 0 without any.
    """
    found = rules() if found is None else found
    keywords = sorted({k for r in found for k in r.keywords} | BASE_KEYWORDS)
    raw = F.coalesce(F.col("text"), F.lit(""))
    held = let(F.lower(raw), lambda low: F.filter(
        F.array(*[F.lit(k) for k in keywords]), lambda k: F.contains(low, k)))
    labels = F.array(*[F.lit(r.label) for r in found])
    weights = F.array(*[F.lit(r.weight) for r in found])

    def labelled(words: Column, phrase: str, label: str) -> Column:
        return F.transform(phrase_places(words, phrase), lambda i: F.struct(
            i.alias("at"), F.lit(label).alias("label")))

    def places(low: Column) -> Column:
        return let(F.regexp_extract_all(low, F.lit(WORD), F.lit(0)), lambda words: F.flatten(F.array(*[
            labelled(words, phrase, label) for phrase, label in BASE_PHRASES.items()])))

    def ranks(low: Column) -> Column:
        tried = F.filter(_literal(found), lambda r: F.arrays_overlap(F.col("held"), r["keywords"]))
        return outermost(F.flatten(F.transform(
            tried, lambda r: rule_spans(low, r["pattern"], r["rank"]))))

    gated = docs.select("doc_id", F.regexp_count(raw, F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"),
                        held.alias("held"), raw.alias("text"))
    hits = gated.select("doc_id", "n_words", F.when(F.size("held") > 0, let(
        F.translate("text", UPPER, LOWER), lambda low: F.struct(
            places(low).alias("base"), ranks(low).alias("ranks")))).alias("hit"))
    ruled = F.col("hit.ranks")
    base = F.coalesce("hit.base", F.array().cast("array<struct<at:int,label:string>>"))  # a null array may have size -1
    at = F.transform(base, lambda b: b["at"])
    base_labels = F.transform(base, lambda b: b["label"])
    rule_labels = F.coalesce(F.transform(ruled, lambda r: F.get(labels, r)), F.array().cast("array<string>"))
    sure = F.array_max(F.transform(ruled, lambda r: F.get(weights, r)))
    return hits.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, rule_labels)), ",").alias("labels"),
        F.coalesce(F.greatest(sure, F.when(F.size(base) > 0, 0.7)), F.lit(0.0)).alias("score"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in each document."""
    return scan(read_table(spark, root, "documents"))
