"""Finding credentials in texts, by known forms and by how badly they tokenize.

Known forms are assignments to names like ``password``, cloud access keys and
long runs of hex digits. Beyond these, a long string of letters and digits is
suspect if a byte-pair vocabulary needs many tokens for it: words and names made
of words take few tokens, random characters take one for every two or so.
Digests and UUIDs are random by nature and not secret, so they are left out.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Strings of fewer characters a token than this are random.
LEAST_CHARS_PER_TOKEN = 2.4
#: The same for strings of letters alone, where long words of some languages come near 2.1.
LEAST_LETTERS_PER_TOKEN = 2.05

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_PUBLIC = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"  # digests
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")  # UUIDs
KINDS = ("assign", "access", "hex", "random")


@lru_cache(2)
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _random(text: str, folder: str) -> bool:
    if text.isalpha():
        plain = text.lower() if text.isupper() else text  # words in capitals take more tokens
        return len(text) < LEAST_LETTERS_PER_TOKEN * len(_encoding(folder).encode_ordinary(plain))
    if not re.search("[0-9]", text) or not re.search("[A-Za-z]", text) or _PUBLIC.fullmatch(text):
        return False
    return len(text) < LEAST_CHARS_PER_TOKEN * len(_encoding(folder).encode_ordinary(text))


def secrets(text: str | None, folder: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` in code points, in order; kinds count from zero as in ``KINDS``."""
    if not text:
        return []
    low = text.lower()
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if any(n in low for n in _NAMES) else []
    long = list(_LONG.finditer(text))
    if long:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        for m in long:
            if not any(a < m.end() and m.start() < b for a, _, b in found) and _random(m[0], folder):
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _folder(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def find_secrets(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """All secrets of each text: ``doc_id, spans`` with ``kind, start, end`` in code points, end exclusive.

    ``folder`` holds the vocabulary file and defaults to ``TOKENIZER_DIR``.
    Spans are in order of start, then kind as in ``KINDS``. Spans of known forms
    can overlap each other; a random string is reported only where none of them
    is. Null and empty texts have no spans.
    """
    folder = _folder(folder)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secrets(t.as_py(), folder)] for t in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "spans": pa.array(found, spans)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, spans array<struct<kind:string, start:int, end:int>>")


def redact(docs: DataFrame, folder: str | None = None, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; rows and other columns stay as they are."""
    folder = _folder(folder)

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for a, _, b in secrets(text, folder):
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in texts:
            yield pd.Series([clean(None if t is None or t != t else t) for t in text], dtype=object)

    return docs.withColumn("text", run(F.col("text").cast("string")))
