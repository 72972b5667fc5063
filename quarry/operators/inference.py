"""Applying a caller-supplied model to a table.

``batch_infer`` turns any model with a ``predict(list[str]) -> list`` method
into an Arrow-batched column function.  The model is built by the caller's
loader at most once per Python worker and reused for every batch, blank
inputs are skipped (their output is NULL), and no weights travel with the
task: only the loader function is shipped.

:class:`HashingEmbedder` and :class:`CapitalizedNameTagger` are small
deterministic models with that interface.  They stand in for pretrained
sentence encoders and name taggers, which a deployment plugs in through the
same loader argument.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MODELS: dict[str, object] = {}


def _cached(name: str, loader: Callable[[], object]):
    model = _MODELS.get(name)
    if model is None:
        model = loader()
        _MODELS[name] = model
    return model


def batch_infer(text: Column, loader: Callable[[], object], return_type: T.DataType,
                name: str | None = None) -> Column:
    """Column of ``model.predict`` outputs for the non-blank values of ``text``."""
    key = name or f"{loader.__module__}.{getattr(loader, '__qualname__', repr(loader))}"

    def infer(s: pd.Series) -> pd.Series:
        model = _cached(key, loader)
        values = s.tolist()
        live = [i for i, v in enumerate(values) if isinstance(v, str) and v.strip()]
        out = [None] * len(values)
        if live:
            preds = model.predict([values[i] for i in live])
            for i, p in zip(live, preds):
                out[i] = p
        return pd.Series(out, dtype="object")

    return F.pandas_udf(infer, return_type)(text)


class HashingEmbedder:
    """Bag-of-words embedding: each lower-cased word adds a signed unit to
    one of ``dim`` buckets chosen by its MD5 digest; the sum is L2-normalized.
    Two texts sharing vocabulary get a high cosine, which is the property the
    matching score needs."""

    def __init__(self, dim: int = 64):
        self.dim = dim
        self._cache: dict[str, tuple[int, float]] = {}

    def _slot(self, word: str) -> tuple[int, float]:
        hit = self._cache.get(word)
        if hit is None:
            h = hashlib.md5(word.encode("utf-8")).digest()
            hit = (int.from_bytes(h[:4], "little") % self.dim, 1.0 if h[4] & 1 else -1.0)
            self._cache[word] = hit
        return hit

    def predict(self, texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            v = np.zeros(self.dim)
            for w in re.findall(r"\w\w+", t.lower()):
                i, sign = self._slot(w)
                v[i] += sign
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).astype("float32").tolist())
        return out


class CapitalizedNameTagger:
    """Tags runs of 2-4 capitalized words: ``ORG`` when the run contains an
    organization word (University, Institute, ...), else ``PER``.  The
    confidence grows with the run length."""

    ORG_WORDS = ("University", "Institute", "College", "School", "Inc", "Ltd", "Labs",
                 "Corporation", "Company")
    _RUN = re.compile(r"\b[A-Z][a-zà-ÿ]+(?:[ \t]+[A-Z][a-zà-ÿ]+){1,3}\b")

    def predict(self, texts: list[str]) -> list[list[dict]]:
        out = []
        for t in texts:
            ents = []
            for m in self._RUN.finditer(t):
                words = m.group(0).split()
                label = "ORG" if any(w in self.ORG_WORDS for w in words) else "PER"
                ents.append({"text": m.group(0), "label": label,
                             "score": 1.0 - 0.5 ** (len(words) + 1),
                             "start": m.start(), "end": m.end()})
            out.append(ents)
        return out


def hashing_embedder() -> HashingEmbedder:
    return HashingEmbedder(64)


def name_tagger() -> CapitalizedNameTagger:
    return CapitalizedNameTagger()


EMBEDDING = T.ArrayType(T.FloatType())
ENTITIES = T.ArrayType(T.StructType([
    T.StructField("text", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType())]))
