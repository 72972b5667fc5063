"""Byte-level BPE with reuse of content-defined chunks.

Documents of a crawl share passages.  A text is cut into chunks where a rolling hash of its last bytes says so, hence at the same
places wherever the same passage stands, and each worker encodes a chunk once
and remembers it.  A cut may fall inside a token, so the ends of neighbouring
chunks are joined and encoded again, from the last place before the cut to
the first place after it at which every encoding agrees: in front of a blank
that a visible ASCII character follows, where the tokenizer always starts a
new word.  The result equals the encoding of the whole text, token for token.

The tokenizer file is the JSON of the ``tokenizers`` library; texts that hold
a special token's string get that token's id, as there.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BITS = 11  # a chunk has about 2 KB
KEPT_CHUNKS = 20_000  # a worker remembers so many before it starts afresh
_PLACE = re.compile(rb" (?=[!-~])")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (default: the variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_of() -> dict[str, int]:
    """Byte for each printable stand-in that the file's token strings use."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Memo(dict):
    """Remembers ``make`` of each key; starts afresh when it holds too many."""

    def __init__(self, make, most: int) -> None:
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


class Bpe:
    """One worker's tokenizer.  Encodings are little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        self._path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of, special = _byte_of(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._core = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.bytes_of = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self._special = tuple(special)
        self._chunks = _Memo(self._chunk, KEPT_CHUNKS)
        self._joints = _Memo(lambda data: self.encode(data.decode()), KEPT_CHUNKS)

    @functools.cached_property
    def _slow(self) -> tokenizers.Tokenizer:
        """The same tokenizer, slower, without a limit on runs of blanks."""
        whole = tokenizers.Tokenizer.from_file(self._path)
        whole.no_truncation()
        whole.no_padding()
        return whole

    def encode(self, text: str) -> bytes:
        """Ids of a text, encoded in one piece."""
        allowed = "all" if any(t in text for t in self._special) else set()
        try:
            return self._core.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()).tobytes()
        except ValueError:  # the pattern's stack is too small for about a million blanks in a row
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _chunk(self, data: bytes) -> tuple[bytes, bytes | None, bytes]:
        """Bytes before the first safe place, ids between it and the last, the bytes after."""
        found = _PLACE.search(data)
        if not found:
            return data, None, b""
        first = found.start()
        last = data.rfind(b" ", first, len(data) - 1)
        while not _PLACE.match(data, last):
            last = data.rfind(b" ", first, last)
        return data[:first], self.encode(data[first:last].decode()), data[last:]

    def encode_chunked(self, text: str) -> bytes:
        """Ids of a text by way of its chunks."""
        data, ids, open_end = text.encode("utf-8", "replace"), [], b""
        start = 0
        for stop in (*chunk_ends(data), len(data)):
            head, middle, tail = self._chunks[data[start:stop]]
            start = stop
            if middle is None:
                open_end += head
            else:
                ids += [self._joints[open_end + head], middle]
                open_end = tail
        return b"".join([*ids, self._joints[open_end]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a sequence of ids, in UTF-8."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


def chunk_ends(data: bytes, bits: int = CHUNK_BITS) -> list[int]:
    """Offsets at which a text is cut: about every ``2 ** bits`` bytes, where
    a hash of the last four bytes is zero, never inside a character."""
    b = np.frombuffer(data, dtype=np.uint8)
    if len(b) < 8:
        return []
    window = np.lib.stride_tricks.as_strided(b[:4].view("<u4"), (len(b) - 4,), (1,))
    hit = np.flatnonzero((window * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits) == 0) + 4
    return hit[(b[hit] & 0xC0) != 0x80].tolist()


@functools.lru_cache(maxsize=2)
def worker_bpe(path: str) -> Bpe:
    """The tokenizer of this worker process, loaded once."""
    return Bpe(path)


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text; one row per document with digests of both.

    Null counts as the empty text, which has no token.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = worker_bpe(path)
        decimal = [str(i).encode() for i in range(max(bpe.bytes_of) + 1)]
        for texts in batches:
            rows = []
            for text in texts:
                ids = np.frombuffer(bpe.encode_chunked(text or ""), dtype="<u4")
                listed = b",".join(map(decimal.__getitem__, ids.tolist()))
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")


def corpus_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's encoding."""
    return encoding_digests(read_table(spark, root, "documents"), tokenizer_path())
