"""Finds credentials in texts: by their usual forms, and by how badly a tokenizer compresses them.

A byte-pair vocabulary learnt from ordinary text spends few tokens on words and many on random
characters. A long string with few characters a token is therefore a likely key, unless its form
shows that it is a digest or an identifier. Words joined to a key, as in a path, are told apart from it.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from pathlib import Path

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.llm.spans import SPAN, Covered, in_text_order
from quillcast.session import ship_package

#: Kinds found by their form, and the kind found by token efficiency.
FORMS, RANDOM = ("assign", "access", "hex"), "random"
#: Characters a token below which a string counts as random.
MAX_CHARS_PER_TOKEN = 2.0
#: Characters that a random string has at least.
MIN_RANDOM_CHARS = 20

_ASSIGNED_NAMES = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM_CHARS},}}")
#: What separators leave of a long string; a key in base 64 may end in padding.
_PIECE = re.compile(r"([A-Za-z0-9]++)={0,2}")
_DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
_UUID = re.compile(r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}(?![A-Za-z0-9])")
# Digests in base 64 after their method's name: package integrity values and key fingerprints.
_NAMED_DIGEST = re.compile(
    r"(?<![A-Za-z0-9])(?ai:sha)(?:1[-:=][\w+/-]{27}|256[-:=][\w+/-]{43}|384[-:=][\w+/-]{64}|512[-:=][\w+/-]{86})={0,2}(?![\w+/=-])", re.ASCII
)
# Sortable identifiers in base 32; those made from 2004 to 2039 begin so.
_SORTABLE_ID = re.compile(r"01[0-9A-HJKMNP-TV-Z]{24}")

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "vocabulary", pat_str=_SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def _random_strings(text: str, covered: Covered, encoding: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple[int, int]]:
    """Spans of long strings that compress badly, outside of ``covered``.

    Keys may hold the same separators that join words, so neighbouring pieces count together until
    one that compresses well, a digest or a covered one ends them. Words around a key cannot hide it.
    A separator next to a key is reported with it, since it may be its first or last character.
    """
    found = []
    digests = Covered([("digest", *m.span()) for m in _NAMED_DIGEST.finditer(text)])
    for run in _LONG.finditer(text):
        known = Covered([("uuid", *m.span()) for m in _UUID.finditer(text, *run.span())])
        start = end = None
        excess = 0.0  # tokens above those that ordinary text of this length takes, in characters
        for m in _PIECE.finditer(text, *run.span()):
            # Constants are written in capitals, which the vocabulary knows less well than the same words in small letters.
            word = m[1].lower() if m[1].isalpha() and m[1].isupper() else m[1]
            gain = max_chars_per_token * len(encoding.encode_ordinary(word)) - len(word)
            is_known = digests(*m.span()) or known(*m.span()) or _DIGEST.fullmatch(m[1]) or _SORTABLE_ID.fullmatch(m[1])
            if gain < 0 or covered(*m.span()) or is_known:
                found.append((start, end, excess))
                start, excess = None, 0.0
                continue
            if start is None:
                start = m.start() - (m.start() > run.start() and text[m.start() - 1] != "=")
            end, excess = min(run.end(), m.end() + 1), excess + gain
            if m.end() > m.end(1):  # an equals sign ends a key or comes before one
                found.append((start, m.end(), excess))
                start, excess = None, 0.0
        found.append((start, end, excess))
    return [(s, e) for s, e, excess in found if excess > 0 and e - s >= MIN_RANDOM_CHARS]


def secrets_in(text: str | None, ranks: bytes, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of one text, by start. ``ranks`` is a tiktoken vocabulary file's content."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGNED_NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [(RANDOM, *span) for span in _random_strings(text, Covered(found), _encoding(ranks), max_chars_per_token)]
    return in_text_order(found, (*FORMS, RANDOM))


def find_secrets(docs: DataFrame, vocabulary: str, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Adds ``secrets``, an array of spans (kind, start, end), to every row, by its ``text``.

    ``vocabulary`` is the path of a tiktoken rank file; it is read once here and sent to the
    executors. Kinds are ``assign`` (a value given to a password, secret, token or API key),
    ``access`` (an access key id), ``hex`` (24 or more hexadecimal digits) and ``random``, which
    is reported only where no other kind is. Null and empty texts have no spans. A column named
    ``secrets`` is replaced.
    """
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    @F.pandas_udf(f"array<{SPAN}>")
    def scan(texts: pd.Series) -> pd.Series:
        found = (secrets_in(t, ranks.value, max_chars_per_token) for t in texts)
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found], dtype=object)

    return docs.withColumn("secrets", scan("text"))
