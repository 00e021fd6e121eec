"""Secret scans that read assignments.

Fixed patterns find keys that give themselves away. Beyond them, a small lexer reads source and
configuration syntax into pairs of a name and a literal. A name that is assigned another name takes its
literals, so a constant is found where it was written, before or after its use; so does a name that is
assigned a call or a sum with literals in it. A literal is reported when the names it reaches are sensitive
enough for how random it looks; what is called a password is one however it looks. Private keys in text
form are found by their first line.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import small_batches, tidy

FIXED_KINDS = ("assign", "access", "hex")
KINDS = (*FIXED_KINDS, "literal", "block")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A private key up to its end line, or as far as its lines go if that is missing. Line ends may be escaped.
KEY_BLOCK = re.compile(
    r"""-----BEGIN\ (?P<of>[A-Z0-9 ]{0,40}PRIVATE\ KEY(?:\ BLOCK)?)-----
    (?: (?:[^-]++|-(?!----))*+ -----END\ (?P=of)-----
    | (?: (?:\s|\\[nr])++ (?: (?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*+ | [A-Za-z0-9+/=]{16,}+ | [A-Za-z0-9+/=]++(?=["'`]|\Z) ) )++ )""",
    re.VERBOSE,
)

# name = "literal", name: str = 'literal', name := literal, name => other_name, export NAME=literal,
# var name string = ("literal"), and a block of indented lines after "name: |".
NAME = r"(?<![\w$.-])[\w$.-]*+"
TYPE = r"[A-Za-z_][\w.]*+(?:\[[^\]\n=]*+\]|<[^>\n=]*+>)?+(?:[ \t]*+\|[ \t]*+[A-Za-z_][\w.]*+)*+\??+"
QUOTED = r"""\"{3}(?P<long>(?:[^"\\]++|\\.|"(?!""))++)\"{3}|'{3}(?P<long1>(?:[^'\\]++|\\.|'(?!''))++)'{3}
    |"(?P<double>(?:[^"\\\n]++|\\.)++)"|'(?P<single>(?:[^'\\\n]++|\\.)++)'"""
PAIR = re.compile(
    rf"""(?: (?<![\w$.-])(?:var|const)[ \t]++(?P<declared>[\w$]++)[ \t]++[\w.*\[\]]++
    | (?P<name>{NAME})["'\]]{{0,2}}(?:[ \t]*+:[ \t]*+{TYPE}(?=[ \t]*+=(?![=>])))?+ )
    [ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+ (?:\(\s*+)*+ (?:[bBrRuUfF]{{1,2}}(?=["']))?+
    (?: {QUOTED} | [|>][+-]?[ \t]*+\n(?P<indent>[ \t]++)(?P<block>[^\n]++(?:\n(?P=indent)[^\n]++)*+) | (?P<bare>[^\s"',;(){{}}\[\]<>]++) )""",
    re.ASCII | re.VERBOSE,
)
# What an expression is made of, as far as it matters where it ends and which literals it holds.
PART = re.compile(rf"""{QUOTED} | (?P<open>[(\[{{]) | (?P<close>[)\]}}]) | (?P<end>[\n;,]) | [^"'()\[\]{{}}\n;,]++ | .""", re.VERBOSE)
GOES_ON = re.compile(r"[ \t]*+\+|\(")
# Literals that name where a secret is kept, as in getenv("API_KEY").
SETTING = re.compile(r"[A-Z][A-Z0-9]*(?:_[A-Z0-9]+)*")
PLACEHOLDER = re.compile(r"^(?:(?:\$[a-z_({]|%[a-z_(]|[<{]).*|x{3,}|\*{3,}|\.{3,}|changeme|example|none|null|true|false|todo)$", re.IGNORECASE)

# How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "apikey": 3, "privatekey": 3, "accesskey": 3, "signingkey": 3, "encryptionkey": 3,
    "auth": 1.5, "bearer": 2, "private": 1, "access": 1, "api": 1.5, "key": 1.5, "salt": 1.5, "session": 1, "signature": 1.5,
}
LEAST_SCORE = 6.0
# Parts of names whose quoted values are secret however they look.
STRONG = {"password", "passwd", "pwd", "passphrase", "secret"}


def name_parts(name: str) -> list[str]:
    return [p.lower() for p in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]


def name_score(name: str) -> float:
    """The sensitivity of a name's parts: ``db_password``, ``dbPassword`` and ``db.password`` agree."""
    return sum(SENSITIVE.get(p, 0) for p in name_parts(name))


def randomness(literal: str) -> float:
    """Entropy of the literal's characters in bits; 0 for placeholders and short or spaced text."""
    if len(literal) < 8 or " " in literal or PLACEHOLDER.match(literal):
        return 0.0
    total = len(literal)
    return -sum(n / total * math.log2(n / total) for n in Counter(literal).values())


def assigned_literals(text: str, known: Container[tuple[int, int]] = ()) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name in ``text``, in whatever order the names between
    them are assigned. A name that is assigned several times stands for all of its literals. Passwords and
    the like need not look random, unless their spans are ``known`` already."""
    values: dict[str, list[tuple[int, int, bool]]] = {}
    for m in PAIR.finditer(text):
        own = values.setdefault(m["declared"] or m["name"], [])
        goes_on = GOES_ON.match(text, m.end())
        if not goes_on or goes_on[0] != "(":  # else it is a function's name
            own.append((*m.span(m.lastgroup), m.lastgroup != "bare"))
        if goes_on:
            own += [(a, b, True) for a, b in _literals_of_expression(text, m.end()) if not SETTING.fullmatch(text, a, b)]
    scores = {name: score for name in values if (score := name_score(name))}
    found = set()
    # The most sensitive names go first, so each literal meets the one that counts.
    for name, start, end, _ in _reached(text, values, sorted(scores, key=scores.get, reverse=True)):
        if scores[name] + randomness(text[start:end]) >= LEAST_SCORE and not _plain_word(text[start:end]):
            found.add((start, end))
    for _, start, end, quoted in _reached(text, values, [name for name in scores if not STRONG.isdisjoint(name_parts(name))]):
        if quoted and (start, end) not in known and not PLACEHOLDER.match(text[start:end]):
            found.add((start, end))
    return sorted(found)


def _literals_of_expression(text: str, at: int) -> Iterator[tuple[int, int]]:
    """Spans of the quoted literals from ``at`` to the end of the expression: its line's end, or the comma
    or bracket that closes it."""
    depth = 0
    for m in PART.finditer(text, at):
        kind = m.lastgroup
        depth += (kind == "open") - (kind == "close")
        if depth < 0 or (kind == "end" and not depth):
            return
        if kind not in (None, "open", "close", "end"):
            yield m.span(kind)


def _reached(text: str, values: dict[str, list[tuple[int, int, bool]]], names: Iterable[str]) -> Iterator[tuple[str, int, int, bool]]:
    """Each literal that ``names`` reach, once: the first name that does, its span, and if it is quoted."""
    seen = set()
    for first in names:
        ahead = [first]
        while ahead:
            if (name := ahead.pop()) in seen:
                continue
            seen.add(name)
            for start, end, quoted in values[name]:
                if not quoted and text[start:end] in values:
                    ahead.append(text[start:end])
                else:
                    yield first, start, end, quoted


def _plain_word(literal: str) -> bool:
    """Letters of one case, with at most a capital first, and marks around them: prose, not a key."""
    word = literal.strip("._-!?:/*#&%$+=|")
    return word.isalpha() and (word[1:].islower() or word.isupper())


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """All spans as start, end (exclusive, in code points) and kind, by start and then kind."""
    text = text or ""
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    lowered = text.lower()  # only to skip the slower patterns where they can't match
    if "PRIVATE KEY" in text:
        found += [(m.start(), m.end(), "block") for m in KEY_BLOCK.finditer(text)]
    known = set()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        assigned = [m for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        found += [(m.start(), m.end(), "assign") for m in assigned]
        known = {m.span(2) for m in assigned}
    if ("=" in text or ":" in text) and any(part in lowered for part in SENSITIVE):
        found += [(a, b, "literal") for a, b in assigned_literals(text, known)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str, spans: list[tuple[int, int, str]], mask: str = "[SECRET]") -> str:
    """``text`` with the secrets in ``spans`` replaced by ``mask``; names of assigned values stay."""
    values = sorted((ASSIGN.match(text, start).start(2) if kind == "assign" else start, end) for start, end, kind in spans)
    parts, at = [], 0
    for start, end in values:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key`` and ``found``, an array of ``kind``, ``start`` and ``end``. A null text is
    empty; repeated rows give repeated results."""
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in small_batches(batches):
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], [key, "found"])

    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, found array<struct<kind: string, start: int, end: int>>")


def span_digest(docs: DataFrame) -> DataFrame:
    """Counts per kind of fixed pattern, a digest of their spans, and all spans as text."""
    found = scan_secrets(docs)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("found", lambda s: s["kind"].isin(*FIXED_KINDS))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def redact_secrets(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """``docs`` with all secrets masked, and the column ``length``, if there is one, brought up to date.
    Other columns and rows stay as they are."""
    place = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t and redact(t, find_secrets(t)) for t in batch.column(place).to_pylist()]
            columns = [*batch.columns]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            if length in batch.schema.names:
                at = batch.schema.names.index(length)
                columns[at] = pa.array([None if t is None else len(t) for t in texts], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(tidy(mask), docs.schema)
