"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers, plain or disguised.

Disguises are undone on a rewritten copy of the text: look-alike characters become plain
ones, spelled digits become digits, and ``(at)`` or ``dot`` become their signs.  Every piece
of the copy knows the characters it came from, so what is found there is reported where it
stands in the text as given.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from triplewise.llm.text import per_text, plain_words
from triplewise.session import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip(
    "АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοıɑɡ",
    "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXoiag", strict=True,
))
#: Signs that stand for others in addresses and numbers.
SIGNS = {"‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "−": "-", "。": ".", "·": "."}
#: Digits as words in English, German, French and Spanish; the article "un" is none.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_DIGIT = r"(?:" + "|".join(DIGIT_WORDS) + r")\b"
_BRACKETED = r" {0,3}[\[({<] {0,3}(?:%s) {0,3}[\])}>] {0,3}"
_REWRITE = re.compile(
    r"(?P<at>" + _BRACKETED % "at|@|arroba" + r"| {1,3}at {1,3}(?=[a-z0-9-]{1,63} {1,3}dot {1,3}[a-z0-9]))"
    r"|(?P<dot>" + _BRACKETED % r"dot|\.|punkt|point|punto" + r"|(?<=[a-z0-9]) {1,3}dot {1,3}(?=[a-z0-9]))"
    r"|(?P<digit>\b" + _DIGIT + r")(?P<gap>[ ,-]{1,3}(?=" + _DIGIT + r"))?"
    r"|(?P<plus>\bplus {1,3}(?=[0-9]|" + _DIGIT + r"))"
    r"|(?P<nothing>[\xad\u200b-\u200d\u2060\ufeff]+)",
    re.IGNORECASE,
)
_SIGN_OF = {"at": "@", "dot": ".", "plus": "+", "nothing": ""}
#: A text without any of these words and without such a bracket has nothing to rewrite.
_HINTS = frozenset(w.encode() for w in (*DIGIT_WORDS, "dot", "punkt", "point", "punto", "arroba"))
_BRACKET = re.compile(r"[\[({<] {0,3}(?:[@.]|[aA][tT]\b)")
#: Characters that may have to be replaced; plain Latin text has none.
_ODD = re.compile(r"[\xa0\xad\xb7\u0131\u0250-\U0010ffff]")


class _Plain(dict):
    """Each character as the one it looks like, worked out when first met."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        plain = LOOK_ALIKES.get(letter) or SIGNS.get(letter)
        if plain is None and code > 0x7F:
            digit = unicodedata.digit(letter, None) if unicodedata.category(letter) == "Nd" else None
            folded = unicodedata.normalize("NFKC", letter) if digit is None else str(digit)
            plain = folded if len(folded) == 1 and folded.isascii() else letter
        self[code] = plain = plain or letter
        return plain


_PLAIN = _Plain()


def _emails(text: str) -> Iterator[Span]:
    """From each ``@`` back over the name; no name is read twice, so time grows with the text's length only."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _is_card(digits: str) -> bool:
    """14 to 19 digits whose Luhn sum ends in 0."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind in ``KINDS``, end) of what is written plainly, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in m[0].split(".")))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(_digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


class Rewritten:
    """A text without disguises; ``source`` maps its spans back to the text as given."""

    def __init__(self, text: str):
        plain = text.translate(_PLAIN) if _ODD.search(text) else text
        parts: list[str] = []
        self.starts: list[int] = []
        self.sources: list[tuple[int, int, bool]] = []
        self.size = done = 0

        def add(part: str, start: int, end: int, copied: bool) -> None:
            if part:
                self.starts.append(self.size)
                self.sources.append((start, end, copied))
                parts.append(part)
                self.size += len(part)

        for m in _REWRITE.finditer(plain):
            add(plain[done : m.start()], done, m.start(), True)
            if m["digit"]:
                add(DIGIT_WORDS[m["digit"].lower()], m.start(), m.end("digit"), False)
            else:
                add(_SIGN_OF[m.lastgroup], m.start(), m.end(), False)
            done = m.end()
        add(plain[done:], done, len(plain), True)
        self.text = "".join(parts)

    def source(self, start: int, end: int) -> Span:
        """The characters that this span of the rewritten text came from."""
        first, last = (bisect_right(self.starts, at) - 1 for at in (start, end - 1))
        begin, _, copied = self.sources[first]
        first_character = begin + start - self.starts[first] if copied else begin
        begin, stop, copied = self.sources[last]
        return first_character, begin + end - self.starts[last] if copied else stop


def disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """What only shows once disguises are undone, in places of ``text``; nothing that lies within a plain one of its kind."""
    odd = _ODD.search(text)
    if not odd and not _BRACKET.search(text) and _HINTS.isdisjoint(plain_words(text.encode("utf-8", "replace"))):
        return []
    rewritten = Rewritten(text)
    found = []
    for start, kind, end in identifiers(rewritten.text):
        first, last = rewritten.source(start, end)
        if text[first:last] != rewritten.text[start:end] and not any(k == kind and s <= first and last <= e for s, k, e in plain):
            found.append((first, kind, last))
    return found


def _listed(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def find(text: str) -> dict:
    """Counts of plain identifiers of each kind, a hash of where they are, and the places of all, disguised ones too."""
    plain = identifiers(text)
    hidden = disguised(text, plain)
    counts = {f"n_{name}": sum(kind == k for _, kind, _ in plain) for k, name in enumerate(KINDS)}
    return counts | {"base_sha256": hashlib.sha256(_listed(plain).encode()).hexdigest(),
                     "spans": _listed(sorted(plain + hidden)), "n_disguised": len(hidden)}


FOUND = StructType([*(StructField(f"n_{k}", LongType()) for k in KINDS), StructField("base_sha256", StringType()),
                    StructField("spans", StringType()), StructField("n_disguised", LongType())])


def personal_data(text: Column) -> Column:
    """Struct of what ``find`` gives; a null text is an empty one, and broken UTF-8 reads as replacement characters."""
    return per_text(text.cast("binary"), FOUND, lambda: lambda value: find((value or b"").decode("utf-8", "replace")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data; repeated rows are each looked at."""
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")
