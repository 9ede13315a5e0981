"""Secrets in whole texts: known forms, and strings that a public vocabulary can't spell briefly.

Three patterns find assigned secrets, access keys and hexadecimal strings.
Beside them every long string is measured in characters per token: words and
names are made of long pieces, random strings of short ones. A string may join
words to a random part, as ``NAME=value`` and URLs do, so its parts count on their own too.
Digests of common lengths and identifiers such as UUIDs, paths and dotted names
are left out of this test, not out of the patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.text import text_udf
from launchpulse.llm.tokens import Vocabulary, vocabulary

KINDS = ("assign", "access", "hex", "random")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG = 20
SEPARATORS = "+/_=-"
CANDIDATE = re.compile(rf"[A-Za-z0-9{SEPARATORS}]{{{LONG},}}")
DIGEST = re.compile(r"(?ai:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
UUID = re.compile(r"(?ai:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})")
#: A part of a candidate with the separators after it; a UUID is one part.
PIECE = re.compile(rf"(?:{UUID.pattern}(?![A-Za-z0-9])|[A-Za-z0-9]+)[{SEPARATORS}]*|[{SEPARATORS}]+")
#: Words, numbers or short codes joined by a separator, as in names of files, flags and paths.
#: Each part matches in one way only, so that long rows of separators take linear time.
#: A part of LONG letters is no sure word and is measured.
PART = rf"(?:[A-Za-z][a-z]{{0,{LONG - 2}}}|[A-Z]{{2,{LONG - 1}}}|[0-9]{{1,8}})?"
IDENTIFIER = re.compile(rf"{PART}(?:[{SEPARATORS}]{PART})*")
CHARS_PER_TOKEN = 2.0

SPANS = "array<struct<kind:string,start:int,end:int>>"


def random_parts(string: str, words: Vocabulary, ratio: float) -> list[tuple[int, int]]:
    """Where ``string`` is random: all of it, or else each long stretch of parts that take many tokens.

    A random string may hold separators itself, so such parts are joined; ``=`` ends a name and with it a stretch.
    """
    known = lambda s: any(x.fullmatch(s) for x in (DIGEST, UUID, IDENTIFIER))
    costly = lambda s: len(s) < ratio * len(words.encode(s)) / 4
    if known(string):
        return []
    if costly(string):
        return [(0, len(string))]
    stretches, start = [], None
    for piece in PIECE.finditer(string):
        part = piece.group().rstrip(SEPARATORS)
        if UUID.fullmatch(part) or not costly(piece.group()):
            start = None
            continue
        if start is None:
            start = piece.start()
            stretches.append((start, start))
        stretches[-1] = start, piece.start() + len(part)
        if "=" in piece.group():
            start = None
    return [(a, b) for a, b in stretches if b - a >= LONG and not known(string[a:b])]


def secret_spans(text: str, words: Vocabulary, ratio: float = CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by start, then kind as in KINDS; positions count characters, the end is exclusive."""
    found = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    for m in CANDIDATE.finditer(text):
        found += [("random", m.start() + a, m.start() + b) for a, b in random_parts(m.group(), words, ratio)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(text: Column | str, rank_path: str, ratio: float = CHARS_PER_TOKEN) -> Column:
    """An array of spans for each whole text; empty where there is none or the text is NULL."""
    rank_file = Path(rank_path).read_bytes()

    @text_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        words = vocabulary(rank_file)
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(x.as_py() or "", words, ratio)]
                            for x in texts], kind)

    return scan(text)


def redact_secrets(docs: DataFrame, rank_path: str, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span found in ``text`` replaced by ``mark``; other texts stay as they are."""
    rank_file = Path(rank_path).read_bytes()

    @text_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(rank_file)
        for texts in batches:
            yield pa.array([None if (t := x.as_py()) is None else without(t, secret_spans(t, words), mark)
                            for x in texts], pa.string())

    return docs.withColumn(text, redact(text))


def without(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """``text`` with each stretch that spans cover, overlapping ones together, replaced by ``mark``."""
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])
