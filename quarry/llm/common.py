"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters of scripts written without blanks between words, for a class in a pattern:
# Thai, Lao and Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = ("\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
            "\U00020000-\U0003ffff")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold of a document: crc32 of its id written as text, modulo ``folds``.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled texts with columns ``text`` and ``label``.

    Only rows that satisfy ``learn`` (over ``doc_id``) take part.  They are
    drawn in the order of a hash of their id, so the draw is the same on every
    run; the ids drawn are few by definition and are broadcast, so the texts
    are filtered where they are read.  Of several labels of one id the largest
    counts; null labels and null texts are left out.
    """
    drawn = (labels.filter(learn & F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.max(label).alias("label")).filter("label is not null")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (docs.select("doc_id", "text").filter("text is not null")
            .join(F.broadcast(drawn), "doc_id").select("text", F.col("label").cast("int").alias("label")))


def slices_of(texts: list[str], most: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``most`` characters, one text at least."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def trained_dictionary(texts: list[bytes], size: int = 65_536, piece: int = 512) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes, trained on pieces of the
    texts, or the end of the plain texts where there are too few to train on."""
    pieces = [t[i:i + piece] for t in texts for i in range(0, len(t), piece)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-size:]


# Bytes of a word stay, A-Z lower-cased; every other ASCII byte becomes a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
                   for b in range(256))


def plain_words(text: str | None) -> bytes:
    """The words of a text (letters, digits and everything beyond ASCII), lower-cased, between blanks."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES)
