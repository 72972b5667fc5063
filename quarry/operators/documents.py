"""Document extraction over a table ``(doc_id, text)``.

Every extractor is a native Column expression applied row by row, so a
table of documents is processed in parallel with no Python in the hot path.
Dictionaries (skills, degrees, headings) are arguments with defaults.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (is_blank, lines_array, strip_all, title_word,
                                   word_count, word_tokens)

# Default skill dictionary, matched case-insensitively as whole terms.
SKILL_TERMS = (
    "python", "sql", "java", "javascript", "c++", "c#", "docker", "kubernetes", "spark",
    "aws", "azure", "react", "node", "tensorflow", "pytorch", "pandas", "numpy", "git",
    "linux", "excel", "tableau", "go", "rust", "scala", "airflow", "kafka", "flask",
    "django", "html", "css", "machine learning", "deep learning", "nlp", "statistics",
)

# Default degree keywords; BE and ME are matched case-sensitively.
DEGREE_TERMS = ("B.Tech", "M.Tech", "B.Sc", "M.Sc", "BE", "ME", "MBA", "PhD", "Bachelor",
                "Master", "BCA", "MCA", "Diploma")
CASE_SENSITIVE_DEGREES = ("BE", "ME")

# Section headings, tested in this order.
HEADINGS = ("education", "experience", "skills", "projects")

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# optional +country code, then 10 digits, 3-3-4 (area code may be bracketed) or 5-5
PHONE_PATTERN = (r"(?:\+\d{1,3}[\s.\-]?)?"
                 r"(?:\d{10}|\(?\d{3}\)?[\s.\-]?\d{3}[\s.\-]\d{4}|\d{5}[\s.\-]\d{5})")


def text_lines(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, line_no, line, n_lines)``: one row per line, numbered from 1."""
    return (df.select(key, lines_array(F.col(text)).alias("_lines"))
            .select(key, F.posexplode("_lines").alias("_pos", "line"),
                    F.size("_lines").alias("n_lines"))
            .select(key, (F.col("_pos") + 1).cast("int").alias("line_no"), "line",
                    F.col("n_lines").cast("int").alias("n_lines")))


def exact_copy_groups(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Documents whose texts are equal after ``\\r\\n`` → ``\\n``.

    Texts are reduced to a SHA-256 digest before the shuffle, so grouping
    moves 32 bytes per document, never the text.  Blank texts are left out.
    """
    norm = F.regexp_replace(F.col(text), "\r\n", "\n")
    digests = (df.where(~is_blank(F.col(text)))
               .select(key, F.sha2(norm, 256).alias("_h")))
    groups = (digests.groupBy("_h")
              .agg(F.min(key).alias("group_id"), F.count(F.lit(1)).cast("int")
                   .alias("n_copies"))
              .where(F.col("n_copies") >= 2))
    return digests.join(groups, "_h").select(key, "group_id", "n_copies")


def tokenize(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    tokens = word_tokens(F.col(text))
    return df.select(key, tokens.alias("tokens"),
                     F.size(tokens).cast("int").alias("n_tokens"))


def token_frequencies(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Corpus counts of lower-cased tokens and the number of documents holding
    each.  Counting per (document, token) first keeps the second shuffle to
    one row per distinct pair."""
    per_doc = (df.select(key, F.explode(word_tokens(F.lower(F.col(text)))).alias("token"))
               .groupBy(key, "token").agg(F.count(F.lit(1)).alias("n")))
    return per_doc.groupBy("token").agg(F.sum("n").cast("bigint").alias("count"),
                                        F.count(F.lit(1)).cast("bigint").alias("docs"))


def first_longest(tokens: Column) -> Column:
    """The first element of maximal length, NULL for an empty array."""
    return F.aggregate(
        tokens, F.lit(None).cast("string"),
        lambda best, t: F.when(best.isNull() | (F.length(t) > F.length(best)), t)
        .otherwise(best))


def text_statistics(df: DataFrame, needle: str = "python", text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    t = F.col(text)
    return df.select(key, F.char_length(t).cast("int").alias("n_chars"),
                     F.size(lines_array(t)).cast("int").alias("n_lines"),
                     F.regexp_count(t, F.lit(re.escape(needle))).cast("int")
                     .alias("needle_count"),
                     first_longest(word_tokens(t)).alias("longest_word"))


def normalize_line(line: Column) -> Column:
    """Split on runs of 2+ blanks; a part made only of single characters
    separated by single spaces is joined and title-cased; rejoin with one
    space and trim."""
    parts = F.split(line, r"[ \t]{2,}")
    fixed = F.transform(parts, lambda p: F.when(
        p.rlike(r"^\S( \S)+$"), title_word(F.regexp_replace(p, " ", ""))).otherwise(p))
    return strip_all(F.array_join(fixed, " "))


def normalize_text(text: Column) -> Column:
    return F.array_join(F.transform(lines_array(text), normalize_line), "\n")


def contacts(text: Column) -> tuple[Column, Column]:
    """(first e-mail address, first phone number reduced to digits and '+')."""
    email = F.regexp_substr(text, F.lit(EMAIL_PATTERN))
    phone = F.regexp_replace(F.regexp_substr(text, F.lit(PHONE_PATTERN)), r"[^\d+]", "")
    return email, phone


def match_terms(text: Column, terms: Sequence[str], boundary: str,
                case_sensitive: Sequence[str] = ()) -> Column:
    """Sorted distinct terms found in ``text`` with ``boundary`` (a character
    class) neither directly before nor after the match.

    All terms go into one alternation (longest first, so a term that is a
    prefix of another is tried after it), and the text is scanned once;
    each match is mapped back to the term's own spelling.
    """
    insensitive = sorted((t for t in terms if t not in case_sensitive), key=len, reverse=True)
    sensitive = sorted((t for t in terms if t in case_sensitive), key=len, reverse=True)
    parts = []
    if insensitive:
        parts.append("(?i:" + "|".join(re.escape(t) for t in insensitive) + ")")
    parts += [re.escape(t) for t in sensitive]
    pattern = f"(?<!{boundary})(?:{'|'.join(parts)})(?!{boundary})"
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    spelling = F.create_map(*[x for t in terms for x in (F.lit(t.lower()), F.lit(t))])
    canon = F.transform(found, lambda w: spelling[F.lower(w)])
    return F.array_sort(F.array_distinct(F.filter(canon, lambda w: w.isNotNull())))


def skills(text: Column, terms: Sequence[str] = SKILL_TERMS) -> Column:
    """Whole-term skills: a letter, digit, '+' or '#' may not touch the match,
    so ``c`` never matches inside ``c++`` and ``c++`` matches before a space."""
    return match_terms(text, terms, r"[\p{L}\p{Nd}+#]")


def degrees(text: Column, terms: Sequence[str] = DEGREE_TERMS) -> Column:
    """Whole-word degree keywords; the dot is literal."""
    return match_terms(text, terms, r"[\p{L}\p{Nd}_]", CASE_SENSITIVE_DEGREES)


def sections(df: DataFrame, text: str = "text", key: str = "doc_id",
             headings: Sequence[str] = HEADINGS, max_words: int = 4) -> DataFrame:
    """``(key, section, text)``: each non-blank line goes to the latest heading
    above it (``general`` before any).  A heading is a line of at most
    ``max_words`` words containing a heading keyword, first keyword winning.

    The running "latest heading" is a window per document, so documents are
    processed in parallel and each task holds at most one document's lines.
    """
    lines = text_lines(df, text, key).where(~is_blank(F.col("line")))
    low = F.lower(F.col("line"))
    tag = None
    for h in headings:
        tag = F.when(F.instr(low, h) > 0, F.lit(h)) if tag is None else \
            tag.when(F.instr(low, h) > 0, F.lit(h))
    tag = F.when(word_count(F.col("line")) <= max_words, tag)
    w = (Window.partitionBy(key).orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = lines.withColumn("_tag", tag).withColumn(
        "section", F.coalesce(F.last("_tag", ignorenulls=True).over(w), F.lit("general")))
    return (tagged.groupBy(key, "section")
            .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_l"))
            .select(key, "section", F.array_join(F.col("_l.line"), "\n").alias("text")))


# One word of a name: letters, perhaps hyphenated or with an apostrophe, or an initial.
NAME_WORD = r"\p{Lu}(?:\.|[\p{L}\p{M}]*(?:[-'’]\p{L}[\p{L}\p{M}]*)*)"
NAME_LINE = rf"^{NAME_WORD}(?: {NAME_WORD}){{1,4}}$"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), lambda w: F.char_length(w) > 1)


def _as_name(line: Column, hint: Column) -> Column:
    """``struct(agrees, name)`` of a line spelled like a name, else NULL.

    ``agrees`` counts the words that the file name repeats.  Lines that name a
    section or a known skill are none.
    """
    words = _words(line)
    known = F.array(*[F.lit(w) for w in sorted({w for t in (*HEADINGS, *SKILL_TERMS, "curriculum vitae", "resume")
                                                for w in t.split()})])
    titled = F.array_join(F.transform(F.split(line, " "), title_word), " ")
    return F.when(line.rlike(NAME_LINE) & ~F.arrays_overlap(words, known), F.struct(
        F.size(F.array_intersect(words, hint)).alias("agrees"), titled.alias("name")))


def name_from_file(file_name: Column) -> Column:
    """File stem without a trailing ``cv``/``resume`` word, separators as
    spaces, each word title-cased."""
    stem = F.regexp_replace(file_name, r"\.[^.]*$", "")
    stem = F.regexp_replace(stem, r"(?i)[_\-\s]*(cv|resume)$", "")
    words = F.filter(F.split(stem, r"[_\-\s]+"), lambda w: w != "")
    return F.when(F.size(words) > 0, F.array_join(F.transform(words, title_word), " "))


def candidate_name(text: Column, file_name: Column) -> Column:
    """The line among the first three non-blank ones that is spelled like a
    name and shares most words with the file name (the earlier of equal ones),
    else the name that the file name spells, else its stem."""
    head = F.slice(F.filter(lines_array(text), lambda l: ~is_blank(l)), 1, 3)
    hint = _words(F.coalesce(file_name, F.lit("")))
    found = F.filter(F.transform(head, lambda l: _as_name(strip_all(normalize_line(l)), hint)),
                     lambda c: c.isNotNull())
    best = F.aggregate(found, F.try_element_at(found, F.lit(1)),
                       lambda a, c: F.when(c["agrees"] > a["agrees"], c).otherwise(a))
    return F.coalesce(best["name"], name_from_file(file_name),
                      F.regexp_replace(file_name, r"\.[^.]*$", ""))


def parse_documents(df: DataFrame, min_chars: int = 20) -> DataFrame:
    """One parsed record per document: name, contacts, skills, degrees,
    sections and size.  A text with fewer than ``min_chars`` non-blank-edged
    characters yields a record with only ``error`` set."""
    t = F.col("text")
    email, phone = contacts(t)
    secs = sections(df).groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("section", "text"))).alias("sections"))
    short = F.char_length(strip_all(t)) < min_chars
    base = df.select(
        "doc_id", short.alias("_short"),
        candidate_name(t, F.col("file_name")).alias("name"), email.alias("email"),
        phone.alias("phone"), skills(t).alias("skills"), degrees(t).alias("degrees"),
        F.char_length(t).cast("int").alias("n_chars"))
    out = base.join(secs, "doc_id", "left")
    def keep(c: str) -> Column:
        return F.when(~F.col("_short"), F.col(c)).alias(c)

    return out.select(
        "doc_id", keep("name"), keep("email"), keep("phone"), keep("skills"), keep("degrees"),
        keep("sections"), "n_chars",
        F.when(F.col("_short"), F.lit("text too short to parse")).alias("error"))


def paragraphs(df: DataFrame, text: str = "text", key: str = "doc_id",
               min_chars: int = 40, fallback_chars: int = 1000) -> DataFrame:
    """``(key, chunk_no, chunk)``: paragraphs split on blank lines, trimmed,
    longer than ``min_chars``; else one chunk of the first characters."""
    norm = F.regexp_replace(F.col(text), "\r\n", "\n")
    chunks = F.filter(F.transform(F.split(norm, r"\n(?:[^\S\n]*\n)+"), strip_all),
                      lambda c: F.char_length(c) > min_chars)
    whole = strip_all(norm)
    fallback = F.when(whole != "", F.array(F.substr(whole, F.lit(1), F.lit(fallback_chars))))
    picked = F.when(F.size(chunks) > 0, chunks).otherwise(
        F.coalesce(fallback, F.array().cast("array<string>")))
    return (df.select(key, F.posexplode(picked).alias("chunk_no", "chunk"))
            .select(key, F.col("chunk_no").cast("int"), "chunk"))
