"""Find secrets in texts, source code and configuration.

Fixed patterns catch keys of a known look. An assignment lexer catches the rest: it reads
name-literal pairs, follows names that are assigned other names, and scores each literal by
what its names say and how random it looks. So `x = "Zk3..."` followed by
`db_password = x` reports the first literal.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame

from transitlake.llm.rows import add_text_columns
from transitlake.llm.spans import Spans

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{16}")

#: Kinds in the order that spans with the same start take.
KINDS = ("assign", "access", "hex", "literal")

#: Words in a name that make it sensitive, with how much they say.
SENSITIVE = {
    "apikey": 1.0, "auth": 0.6, "cert": 0.5, "credential": 1.0, "credentials": 1.0, "key": 0.6, "passphrase": 1.0, "passwd": 1.0,
    "password": 1.0, "private": 0.6, "pwd": 1.0, "salt": 0.6, "secret": 1.0, "signature": 0.5, "token": 0.9,
}

#: Values that stand for a secret instead of being one.
PLACEHOLDERS = re.compile(r"(?ai)change.?me|example|placeholder|dummy|your[-_ ]|xxx|\*\*\*|<.*>|\$\{.*\}|null|none|true|false|undefined")

PAIR = re.compile(
    r"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["'\]]*+\s*+(?:=>|:=|[:=])\s*+"""
    r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`|([^\s"'`,;(){}\[\]]++))"""
)
NAME = re.compile(r"[A-Za-z_$][\w$.-]*")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Least product of the name's and the literal's score.
THRESHOLD = 0.5


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the fixed patterns' matches that are long enough."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if "=" in text or ":" in text else []
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    at = 0
    while m := LONG_HEX.search(text, at):  # the first 16 digits are where the whole run starts
        at = HEX.match(text, m.start()).end()
        found.append((m.start(), at, "hex"))
    return found


def name_score(name: str) -> float:
    """How strongly a name such as `db.apiKey` or `DB_PASSWORD` promises a secret."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    joined = (a + b for a, b in zip(parts, parts[1:], strict=False))
    return max((SENSITIVE.get(p, 0.0) for p in (*parts, *joined)), default=0.0)


def literal_score(value: str) -> float:
    """How random a literal looks: bits per character against what 16 characters can show."""
    if len(value) < 8 or PLACEHOLDERS.search(value) or " " in value.strip():
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    return min(1.0, bits / 3.5) * (1.0 if mixed else 0.7)


def assigned_secrets(text: str) -> list[tuple[int, int, float]]:
    """Start, end and score of literals that reach a sensitive name, directly or through others."""
    if "=" not in text and ":" not in text:
        return []
    literals: dict[str, tuple[int, int]] = {}  # by name, what it holds just now
    best: dict[tuple[int, int], float] = {}
    for m in PAIR.finditer(text):
        name, group = m[1], m.lastindex
        span = m.span(group)
        if group == 5 and NAME.fullmatch(m[5]) and m[5] in literals:
            span = literals[m[5]]
        literals[name] = span
        if promise := name_score(name):
            best[span] = max(best.get(span, 0.0), promise * literal_score(text[slice(*span)]))
    return [(a, b, score) for (a, b), score in sorted(best.items()) if score >= THRESHOLD]


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """All spans by start, then kind; a literal that touches a fixed pattern's match is left out."""
    base = base_spans(text)
    known = Spans(base)
    more = [(a, b, "literal") for a, b, _ in assigned_secrets(text) if not known.overlap(a, b)]
    return sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with `secrets`: the spans found in each whole `text`, in order.

    A span is (kind, start, end) in code points, the end exclusive. A NULL or empty text has
    none. Repeated rows are each scanned; a column named `secrets` is replaced.
    """

    def scan(texts):
        return [[[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t)] for t in texts]]

    return add_text_columns(docs, "secrets array<struct<kind:string,start:int,end:int>>", scan)
