"""Document fingerprints by winnowing, in DataFrame functions only.

A text is read as words between white space.  Where a script writes none, and in
unbroken runs of more than ``LONGEST_WORD`` characters, each character is a
word, so long texts have many words in any language and layout.  Every run of
``GRAM`` words has a hash; of every ``WINDOW`` consecutive hashes the smallest
is kept, the rightmost of equal ones, together with its position.  Two texts
that share ``GRAM + WINDOW - 1`` consecutive words therefore share a kept hash,
and the kept positions say where the match lies.

A kept entry is one long: 34 bits of hash above 30 bits that fall as the
position rises, so the smallest entry of a window is also the rightmost of
equal hashes.  At the end of a text runs and windows are cut short; null
counts as the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import UNSPACED, let, read_table

GRAM, WINDOW = 4, 8
LONGEST_WORD = 40
_SPACE = r"\s\x{85}\p{Z}"
WORD = rf"(?<![^{_SPACE}])[^{_SPACE}{UNSPACED}]{{1,{LONGEST_WORD}}}(?![^{_SPACE}])|[^{_SPACE}]"
POSITION_BITS = 30
LAST_POSITION = (1 << POSITION_BITS) - 1


def _window_minima(values: Column, width: int) -> Column:
    """Smallest of each element and the ``width - 1`` after it, by doubling
    (``width`` is a power of two)."""
    if width == 1:
        return values
    step = width // 2
    return let(_window_minima(values, step), lambda v: F.when(F.size(v) > step, F.zip_with(
        F.slice(v, F.lit(1), F.size(v) - step), F.slice(v, F.lit(step + 1), F.size(v) - step),
        lambda a, b: F.least(a, b))).otherwise(v))


def fingerprint(text: Column) -> Column:
    """The kept entries of a text in order of position (array of long)."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    words = let(found, lambda f: F.transform(F.when(F.size(f) > 0, f).otherwise(F.array(F.lit(""))), lambda w: F.xxhash64(w)))
    runs = let(words, lambda v: F.transform(v, lambda h, i: F.xxhash64(
        h, *[F.get(v, i + j) for j in range(1, GRAM)]).bitwiseOR(F.lit(LAST_POSITION)) - i))
    return F.array_distinct(_window_minima(runs, WINDOW))


def hashes(kept: Column) -> Column:
    """The kept hashes without their positions."""
    return F.transform(kept, lambda e: F.shiftright(e, POSITION_BITS))


def positions(kept: Column) -> Column:
    """Word positions (from 0) of the kept hashes."""
    return F.transform(kept, lambda e: LAST_POSITION - e.bitwiseAND(F.lit(LAST_POSITION)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two sets of hashes, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def as_text(found: Column) -> Column:
    """Hashes as text, joined by blanks."""
    return F.array_join(found.cast("array<string>"), " ")


def with_next(docs: DataFrame, order: str, carried: list[str]) -> DataFrame:
    """Add ``next``: the ``carried`` columns of the following row by ``order``.

    The last row is followed by the first; null keys come first.  Rows are
    dealt to ranges of the key; the row that opens a range is also sent to
    the range before it, so no range has to see another and the table is
    shuffled once.
    """
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    first, cuts = docs.select(key.alias("k")).agg(
        F.min("k"), F.percentile_approx("k", shares, 100 * ranges)).first()
    if first is None:
        first, cuts = 0, []
    cuts = sorted({c for c in cuts if c > first})
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    own = let(key, lambda k: F.size(F.filter(bounds, lambda b: b <= k)))
    copies = F.array_compact(F.array(
        F.struct(own.alias("range"), F.lit(0).alias("copy")),
        F.when(F.array_contains(bounds, key), F.struct((own - 1).alias("range"), F.lit(1).alias("copy"))),
        F.when(key == first, F.struct(F.lit(len(cuts)).alias("range"), F.lit(2).alias("copy")))))
    dealt = docs.select(F.struct("*").alias("row"), key.alias("key"), F.explode(copies).alias("at"))
    by_key = Window.partitionBy("at.range").orderBy("at.copy", "key", *[F.xxhash64(f"row.{c}") for c in carried[:1]])
    return (dealt.withColumn("next", F.lead(F.struct(*[f"row.{c}" for c in carried])).over(by_key))
            .filter("at.copy = 0").select("row.*", "next"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited form, and compare them.

    The edited form replaces the last quarter of the code points by the
    first ones of the next document in id order.  Returns one row per input
    row; equal texts have equal fingerprints.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = texts.withColumn("kept", hashes(fingerprint(F.col("text"))))
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - quarter),
                      F.substring("next.text", F.lit(1), quarter))
    paired = with_next(kept, "doc_id", ["text", "kept"])
    both = paired.select("doc_id", length.cast("long").alias("n_chars"), "kept",
                         F.col("next.kept").alias("next_kept"),
                         let(edited, lambda e: F.struct(F.sha2(e.cast("binary"), 256).alias("sha"),
                                                        hashes(fingerprint(e)).alias("kept"))).alias("edited"))
    return both.select(
        "doc_id", "n_chars", F.col("edited.sha").alias("edited_sha256"),
        as_text(F.col("kept")).alias("fingerprint"),
        as_text(F.col("edited.kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited.kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return fingerprint_documents(read_table(spark, root, "documents"))
