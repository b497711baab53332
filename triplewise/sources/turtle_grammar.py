"""Turtle 1.1 tokens and statements, for the tasks that read one chunk of a file.

Statements end with a ``.`` token, which nothing inside ``[ ]`` or ``( )`` can hold,
so a text can be cut after any of them.  Only long strings carry over line ends.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import urljoin

from triplewise import vocab
from triplewise.functions.terms import CHARACTER_ESCAPE

# Character classes and token forms of the W3C Turtle 1.1 grammar.
_LETTER = (
    r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c\u200d\u2070-\u218f"
    r"\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\U00010000-\U000effff"
)
_NAME = _LETTER + r"_\-0-9\u00b7\u0300-\u036f\u203f\u2040"
_ESCAPED = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_STRING_ESCAPE = CHARACTER_ESCAPE + r"|\\[tbnrf\"'\\]"
_LONG_REST = {q * 3: rf"(?:{q}{{0,2}}(?:[^{q}\\]|{_STRING_ESCAPE}))*+{q}{q}{q}" for q in "\"'"}
_FORMS = {
    "space": r"(?:[ \t\r\n]++|\#[^\r\n]*+)++",
    "string": "|".join(
        [quotes + rest for quotes, rest in _LONG_REST.items()]
        + [rf"{q}(?!{q}{q})(?:[^{q}\\\r\n]++|{_STRING_ESCAPE})*+{q}" for q in "\"'"]
    ),
    "unclosed": r"(?s:(?:\"\"\"|''').*+)",
    "iri": rf"<(?:[^\x00-\x20<>\"{{}}|^`\\]++|{CHARACTER_ESCAPE})*+>",
    "at": r"@[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+",
    "type": r"\^\^",
    "node": rf"_:[{_LETTER}_0-9](?:\.*[{_NAME}])*+",
    "name": rf"(?:[{_LETTER}](?:\.*[{_NAME}])*+)?:(?:(?:[{_LETTER}_0-9:]|{_ESCAPED})(?:\.*(?:[{_NAME}:]|{_ESCAPED}))*+)?",
    "number": r"[+-]?(?:[0-9]+\.[0-9]*[eE][+-]?[0-9]+|\.?[0-9]+[eE][+-]?[0-9]+|[0-9]*\.[0-9]+|[0-9]+)",
    "word": r"[a-zA-Z]++",
    "mark": r"[.;,\[\]()]",
    "bad": r"(?s:.)",
}
_TOKEN = re.compile("|".join(f"(?P<{kind}>{form})" for kind, form in _FORMS.items()))
_CLOSING = {quotes: re.compile(rest) for quotes, rest in _LONG_REST.items()}
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|(.))")
_ONE_CHARACTER = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f"}
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.\-]*:")

# Tokens in a declaration, its keyword included; the forms without @ are written in any case.
_DECLARATIONS = {"@prefix": 3, "prefix": 3, "@base": 2, "base": 2}
BASE = "@base"


class TurtleError(ValueError):
    """The text has no valid continuation from ``position`` on."""

    def __init__(self, position: int):
        super().__init__(position)
        self.position = position


def tokenize(text: str, quotes: str = "") -> tuple[list[tuple[str, str, int]], str]:
    """Tokens as (kind, text, position), and the quotes of a long string still open at the end.

    ``quotes`` are those of the long string that the text starts in, if any.
    """
    start = 0
    if quotes:
        closing = _CLOSING[quotes].match(text)
        if closing is None:
            return [], quotes
        start = closing.end()
    found = [(m.lastgroup, m.group(), m.start()) for m in _TOKEN.finditer(text, start) if m.lastgroup != "space"]
    return found, found[-1][1][:3] if found and found[-1][0] == "unclosed" else ""


def unescape(text: str) -> str:
    """Decode numeric and one-character escapes."""
    if "\\" not in text:
        return text

    def decoded(m: re.Match) -> str:
        return chr(int(m[1] or m[2], 16)) if m[3] is None else _ONE_CHARACTER.get(m[3], m[3])

    return _ESCAPE.sub(decoded, text).encode("utf-16", "surrogatepass").decode("utf-16")


def resolve(iri: str, base: str | None) -> str:
    """``iri`` against ``base``; without a base a relative one stays as it is."""
    if not base or _SCHEME.match(iri):
        return iri
    path, mark, fragment = iri.partition("#")
    scheme, _, rest = base.partition("#")[0].partition(":")
    joined = urljoin("http:" + rest, path).removeprefix("http:") if path else rest
    return f"{scheme}:{joined}{mark}{fragment}"


def _declaration_size(word: str) -> int:
    return _DECLARATIONS.get(word if word.startswith("@") else word.lower(), 0)


def declaration_words(words: list[str]) -> list[str]:
    """The first words and those of all declarations: enough to find declarations that a cut runs through."""
    keep = {0, 1, 2}
    for i, word in enumerate(words):
        if _declaration_size(word):
            keep.update(range(i, i + 3))
    return [words[i] for i in sorted(keep) if i < len(words)]


def outline(text: str, quotes: str = "") -> tuple[str, bool, bool, list[str]]:
    """What a text passes on to the text after it, read without splitting all of it into tokens.

    (quotes of a long string open at the end, whether a statement ends in it, whether one is open at its
    end, words with its declarations).  ``quotes`` are those of the long string that the text starts in.
    """
    lower = text.lower()
    if quotes or len(lower) != len(text) or '"""' in text or "'''" in text:
        tokens, still_open = tokenize(text, quotes)
        words = [word for kind, word, _ in tokens if kind != "unclosed"]
        return still_open, "." in words, bool(tokens) and tokens[-1][1] != ".", declaration_words(words)
    last_keyword = max(lower.rfind("prefix"), lower.rfind("base"))
    words, beyond = [], 0
    for m in _TOKEN.finditer(text):
        if m.lastgroup != "space":
            words.append(m.group())
            beyond += m.start() > last_keyword
            if beyond > 3:
                break
    # No token runs over a line's end here, so the last statement's end is looked for line by line.
    ends, last, end = False, None, len(text)
    while end >= 0 and not ends:
        start = text.rfind("\n", 0, end)
        line = [word for _, word, _ in tokenize(text[start + 1 : end])[0]]
        last = last or (line[-1] if line else None)
        ends, end = "." in line, start
    return "", ends, last not in (None, "."), declaration_words(words)


def declare(words: list[str], names: dict[str, str]) -> list[str]:
    """Add the declarations among ``words`` to ``names``; returns the words of one that is cut off at the end."""
    for i, word in enumerate(words):
        size = _declaration_size(word)
        if size and i + size > len(words):
            return words[i:]
        if size and words[i + size - 1].startswith("<"):
            label = BASE if size == 2 else words[i + 1].removesuffix(":")
            names[label] = resolve(unescape(words[i + size - 1][1:-1]), names.get(BASE))
    return []


@dataclass(slots=True)
class _Frame:
    """One level of nesting: what it is about and which kind of token may come next."""

    want: str = "subject"
    close: str = ""
    subject: str | None = None
    verb: str | None = None
    first_cell: str | None = None


class StatementReader:
    """Reads whole statements into ``triples`` (s, p, o, o_kind, o_datatype, o_lang) and ``prefixes``.

    ``names`` maps prefix labels to namespaces and is updated by declarations.  Labels of blank nodes
    start with ``scope``; ``part`` keeps those of new nodes apart from other parts of the same file.
    """

    def __init__(self, names: dict[str, str], scope: str, part: str):
        self.names = names
        self.scope = scope
        self.part = part
        self.triples: list[tuple] = []
        self.prefixes: list[tuple[str, str, int]] = []
        self._nodes = 0
        self._frames = [_Frame()]

    def read(self, tokens: list[tuple[str, str, int]]) -> None:
        """Read ``tokens`` to their end, which must be the end of a statement."""
        if not tokens:
            return
        last = tokens[-1][2]
        tokens = tokens + [("end", "", last)] * 3
        i = 0
        while tokens[i][0] != "end":
            kind, word, position = tokens[i]
            if kind == "mark":
                self._mark(word, position)
                i += 1
            elif self._frames[-1].want == "subject" and kind in ("at", "word"):
                i += self._declaration(tokens[i : i + 4])
            else:
                term, used = self._term(tokens[i : i + 3])
                self._place(term, position)
                i += used
        if len(self._frames) > 1 or self._frames[0].want != "subject":
            raise TurtleError(last)

    def _new_node(self) -> str:
        self._nodes += 1
        return f"{self.scope}-{self.part}-{self._nodes}"

    def _declaration(self, tokens) -> int:
        words = [word for _, word, _ in tokens]
        size = _declaration_size(words[0])
        kinds = [kind for kind, _, _ in tokens[1:size]]
        if kinds != ["name", "iri"][3 - size :] or size == 3 and not words[1].endswith(":"):
            raise TurtleError(tokens[0][2])
        dotted = words[0].startswith("@")
        if dotted and words[size] != ".":
            raise TurtleError(tokens[size][2])
        declare(words[:size], self.names)
        if size == 3:
            self.prefixes.append((words[1][:-1], words[2][1:-1], tokens[0][2]))
        return size + dotted

    def _iri(self, kind: str, word: str, position: int) -> str:
        if kind == "iri":
            return resolve(unescape(word[1:-1]), self.names.get(BASE))
        label, _, local = word.partition(":")
        if kind != "name" or label not in self.names:
            raise TurtleError(position)
        return self.names[label] + unescape(local)

    def _term(self, tokens) -> tuple[tuple, int]:
        """The term that starts here, and how many tokens it takes."""
        kind, word, position = tokens[0]
        if kind in ("iri", "name"):
            return (self._iri(kind, word, position), "iri", None, None), 1
        if kind == "node":
            return (f"{self.scope}_{word[2:]}", "bnode", None, None), 1
        if kind == "string":
            n = 3 if word[:3] in _CLOSING else 1
            value = unescape(word[n:-n])
            if tokens[1][0] == "at":
                return (value, "literal", None, tokens[1][1][1:]), 2
            if tokens[1][0] == "type":
                return (value, "literal", self._iri(*tokens[2]), None), 3
            return (value, "literal", None, None), 1
        if kind == "number":
            of = "double" if "e" in word.lower() else "decimal" if "." in word else "integer"
            return (word, "literal", vocab.XSD_NS + of, None), 1
        if word in ("true", "false"):
            return (word, "literal", vocab.XSD_NS + "boolean", None), 1
        if word == "a" and self._frames[-1].want.startswith("verb"):
            return (vocab.RDF_TYPE, "iri", None, None), 1
        raise TurtleError(position)

    def _place(self, term: tuple, position: int) -> None:
        """Put a whole term where the innermost level expects one."""
        frame = self._frames[-1]
        if frame.want == "object":
            self.triples.append((frame.subject, frame.verb, *term))
            frame.want = "next"
        elif frame.want.startswith("verb") and term[1] == "iri":
            frame.verb = term[0]
            frame.want = "object"
        elif frame.want == "subject" and term[1] != "literal":
            frame.subject = term[0]
            frame.want = "verb"
        elif frame.want == "item":
            cell = self._new_node()
            if frame.subject is None:
                frame.first_cell = cell
            else:
                self.triples.append((frame.subject, vocab.RDF_NS + "rest", cell, "bnode", None, None))
            self.triples.append((cell, vocab.RDF_NS + "first", *term))
            frame.subject = cell
        else:
            raise TurtleError(position)

    def _mark(self, mark: str, position: int) -> None:
        frame = self._frames[-1]
        may_end = frame.want in ("next", "verb or end", "verb, ; or end")
        if mark == "[" and frame.want in ("subject", "object", "item"):
            self._frames.append(_Frame("verb or end", "]", self._new_node()))
        elif mark == "(" and frame.want in ("subject", "object", "item"):
            self._frames.append(_Frame("item", ")"))
        elif mark == "]" and frame.close == mark and may_end:
            self._frames.pop()
            self._place((frame.subject, "bnode", None, None), position)
            if frame.verb and self._frames[-1].want == "verb":
                self._frames[-1].want = "verb or end"
        elif mark == ")" and frame.close == mark:
            self._frames.pop()
            if frame.subject is not None:
                self.triples.append((frame.subject, vocab.RDF_NS + "rest", vocab.RDF_NS + "nil", "iri", None, None))
            node = (vocab.RDF_NS + "nil", "iri") if frame.first_cell is None else (frame.first_cell, "bnode")
            self._place((*node, None, None), position)
        elif mark == "," and frame.want == "next":
            frame.want = "object"
        elif mark == ";" and frame.want in ("next", "verb, ; or end"):
            frame.want = "verb, ; or end"
        elif mark == "." and not frame.close and may_end:
            self._frames[0] = _Frame()
        else:
            raise TurtleError(position)
