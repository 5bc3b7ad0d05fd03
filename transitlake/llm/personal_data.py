"""Find personal data in texts, also where it is disguised, and keep the original positions.

A disguised text is rewritten in steps: look-alike characters become plain ones, invisible
ones go, "at" and "dot" become signs, and so do spelled digits and a "plus" before them. Each step notes which
source characters a rewritten piece came from, so what is found in the rewritten text maps
back to a span of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.rows import add_text_columns, packed, unpacked
from transitlake.llm.spans import Spans

EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Kinds in the order that spans with the same start take; the last four were disguised.
KINDS = ("email", "ip", "card", "phone", "hidden_email", "hidden_ip", "hidden_card", "hidden_phone")

NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(
    zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo", strict=True)
)

INVISIBLE = "­​‌‍⁠﻿"

DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}

_DIGIT = rf"(?:{'|'.join(DIGIT_WORDS)}|[0-9])"
DIGIT_RUN = re.compile(rf"(?ai)\b{_DIGIT}(?:[\x20,.-]{{1,2}}{_DIGIT}\b){{6,}}")
DIGIT_WORD = re.compile(rf"(?ai)\b(?:{'|'.join(DIGIT_WORDS)})\b")
BRACKETED = re.compile(r"(?ai)\x20?[\[({<]\x20?(at|dot|plus|@|\.)\x20?[\])}>]\x20?")
_AT = r"(?:@|\x20at\x20|\x20?[\[({<]\x20?(?:at|@)\x20?[\])}>]\x20?)"
_DOT = r"(?:\.|\x20dot\x20|\x20?[\[({<]\x20?(?:dot|\.)\x20?[\])}>]\x20?)"
ADDRESS = re.compile(
    rf"(?ai)(?<![\w.%+-])(?<!\x20dot\x20)([\w.%+-]++(?:\x20dot\x20[\w.%+-]++)*+)({_AT})([\w-]++(?:{_DOT}[\w-]++)++)"
)
HOST_PART = re.compile(rf"(?ai)({_DOT})([\w-]++)")
SPOKEN_DOT = re.compile(r"(?ai)\x20dot\x20")
PLUS = re.compile(r"(?ai)\bplus\x20(?=[0-9])")

#: Endings of hosts: of countries, and general ones that are no usual words.
ENDINGS = frozenset(
    """ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch
    ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp
    gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk
    lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe
    pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg
    th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw
    aero app biz com coop dev edu gov info int mil mobi net org xyz""".split()
)

#: Endings that are also English words; in a wholly spoken address they count only where no word follows.
WORDS = frozenset("am as at be by do in is it me my no so to us".split())

SIGNS = {"at": "@", "dot": ".", "plus": "+", "@": "@", ".": "."}


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of name@host, looked for from each @ backwards instead of from each letter."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in NAME_CHARACTERS:
            start -= 1
        if start < at and (host := EMAIL_HOST.match(text, at)):
            end = host.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def luhn(digits: str) -> bool:
    """Whether the checksum of a card number holds."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_octet(part: str) -> bool:
    value = part.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of everything that is written plainly."""
    found = [(a, b, "email") for a, b in _emails(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def _plain_characters() -> dict[int, str]:
    """Look-alike letters, and every digit and full-width sign as its plain character."""
    digits = {c: str(unicodedata.digit(chr(c))) for c in range(128, 0x1FFFF) if unicodedata.category(chr(c)) == "Nd"}
    return {ord(a): b for a, b in LOOK_ALIKES.items()} | digits | {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}


PLAIN = _plain_characters()
SUSPECT = frozenset(map(chr, PLAIN)) | frozenset(INVISIBLE)


class Rewriting:
    """A text under rewriting, with the source span of each of its pieces."""

    def __init__(self, text: str):
        self.text = text
        self.pieces = [(0, 0, len(text), True)]  # start here, start and end in the source, unchanged length

    def source(self, position: int, end: bool = False) -> int:
        """The source position of a position here; inside a changed piece, that piece's edge."""
        here, start, stop, even = self.pieces[bisect_right(self.pieces, (position - end, 1 << 60)) - 1]
        return start + position - here if even else stop if end else start

    def replace(self, changes: list[tuple[int, int, str]]) -> None:
        """Put other text in place of the given spans, which are in order and apart."""
        out, pieces, length, at = [], [], 0, 0
        for a, b, new in [*changes, (len(self.text), len(self.text), "")]:
            while at < a:  # what stays keeps the pieces that it had
                k = bisect_right(self.pieces, (at, 1 << 60)) - 1
                stop = min(a, self.pieces[k + 1][0] if k + 1 < len(self.pieces) else len(self.text))
                pieces.append((length, self.source(at), self.source(stop, end=True), self.pieces[k][3]))
                out.append(self.text[at:stop])
                length += stop - at
                at = stop
            if new:
                pieces.append((length, self.source(a), self.source(b, end=True), False))
                out.append(new)
                length += len(new)
            at = b
        self.text, self.pieces = "".join(out), pieces or [(0, 0, 0, True)]


def rewritten(text: str) -> Rewriting | None:
    """The text without disguises; None if it has none."""
    plain = Rewriting(text)
    if not text.isascii() and not SUSPECT.isdisjoint(text):
        plain.text = text.translate(PLAIN)  # one character for one, so positions hold
        plain.replace([(*m.span(), "") for m in re.finditer(f"[{INVISIBLE}]+", plain.text)])
    steps = (
        _signs,
        lambda t: [c for m in DIGIT_RUN.finditer(t) for c in _spelled(m)],
        lambda t: [(*m.span(), "+") for m in PLUS.finditer(t)] if "plus" in t.lower() else [],
    )
    for step in steps:
        if changes := step(plain.text):
            plain.replace(changes)
    return None if plain.text == text else plain


def _signs(text: str) -> list[tuple[int, int, str]]:
    """The changes that turn bracketed and spoken signs into signs."""
    bracketed = [(*m.span(), SIGNS[m[1].lower()]) for m in BRACKETED.finditer(text)]
    if not bracketed and " dot " not in text.lower():
        return []
    return sorted([*bracketed, *(c for m in ADDRESS.finditer(text) for c in _spoken(m))])


def _spoken(m: re.Match) -> list[tuple[int, int, str]]:
    """The changes that turn the spoken signs of `name at host dot org` into signs.

    Each sign may also be plain or bracketed. The host ends with its last known ending. If it
    has none, any letters end it, but only where an @ or a bracketed sign shows an address.
    """
    spoken_at = m[2].lower() == " at "
    parts = list(HOST_PART.finditer(m.string, m.start(3), m.end(3)))
    certain = not spoken_at or any(len(p[1]) > 1 and p[1].lower() != " dot " for p in parts)
    followed = re.compile(r"\x20\w").match(m.string, m.end())
    known = [p for p in parts if p[2].lower() in ENDINGS and (certain or p[2].lower() not in WORDS or (p is parts[-1] and not followed))]
    last = known or [p for p in parts if certain and p[2].isalpha()]
    if not last:
        return []
    dots = [(*d.span(), ".") for d in SPOKEN_DOT.finditer(m.string, m.start(1), last[-1].end())]
    if not certain and not any(a > m.end(2) for a, *_ in dots):
        return []  # as in "look at example.com"
    return [*dots, (*m.span(2), "@")] if spoken_at else dots


def _spelled(m: re.Match) -> list[tuple[int, int, str]]:
    """The changes that turn a run of spelled digits into digits without gaps."""
    if not DIGIT_WORD.search(m[0]):
        return []
    parts = re.finditer(rf"(?ai){_DIGIT}[\x20,.-]*", m[0])
    end = lambda p: m.start() + p.end()
    return [(m.start() + p.start(), end(p), DIGIT_WORDS.get(p[0].strip(" ,.-").lower(), p[0][0])) for p in parts]


def find_personal_data(text: str) -> list[tuple[int, int, str]]:
    """All spans by start, then kind; a disguised one that lies within a plain one is left out.

    One that reaches beyond a plain span stays beside it: a name of which only the end is
    plain letters is found whole.
    """
    base = base_spans(text)
    plain = rewritten(text)
    if plain is None:
        return sorted(base, key=lambda s: (s[0], KINDS.index(s[2])))
    more, known = set(), Spans(base)
    for a, b, kind in base_spans(plain.text):
        start, end = plain.source(a), plain.source(b, end=True)
        if not known.cover(start, end):
            more.add((start, end, f"hidden_{kind}"))
    return sorted([*base, *more], key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with `personal_data`: the spans found in each whole `text`, in order.

    A span is (kind, start, end) in code points, the end exclusive. A NULL or empty text has
    none. Repeated rows are each scanned; a column named `personal_data` is replaced.
    """

    def scan(texts):
        return [[[{"kind": k, "start": a, "end": b} for a, b, k in find_personal_data(t)] for t in texts]]

    return add_text_columns(docs, "personal_data array<struct<kind:string,start:int,end:int>>", scan)


def redact(text: str) -> str:
    """The text with personal data replaced by its kind, as in `[EMAIL]`; overlapping spans as one."""
    out, at = [], 0
    for start, end, kind in find_personal_data(text):
        if start >= at:
            out += [text[at:start], f"[{kind.removeprefix('hidden_').upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in `text` replaced by its kind; a NULL text stays NULL."""
    redacted = add_text_columns(packed(docs), "redacted string", lambda texts: [[redact(t) for t in texts]])
    return unpacked(redacted.withColumn("text", F.when(F.col("text").isNotNull(), F.col("redacted"))), docs)
