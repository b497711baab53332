"""Column expressions over RDF terms.

Every function maps Columns to a Column, so Catalyst keeps them inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplewise import vocab

_HEX = "[0-9A-Fa-f]"
_BMP = rf"(?:[0-9A-CE-Fa-ce-f]{_HEX}{{3}}|[dD][0-7]{_HEX}{{2}})"
# Numeric escapes of characters that exist; a UTF-16 surrogate pair written as two \u escapes is one.
CHARACTER_ESCAPE = (
    rf"\\u{_BMP}|\\u[dD][89abAB]{_HEX}{{2}}\\u[dD][c-fC-F]{_HEX}{{2}}"
    rf"|\\U(?:0000{_BMP}|000[1-9A-Fa-f]{_HEX}{{4}}|0010{_HEX}{{4}})"
)
# One escape sequence or one run of plain text, scanned left to right so that an
# escaped backslash is consumed before the character that follows it.
_ESCAPE_TOKENS = CHARACTER_ESCAPE + r"|\\[tbnrf\"'\\]|[^\\]+|\\"

# Single-character escapes of N-Triples and Turtle strings.
_ECHAR = {
    "\\t": "\t",
    "\\b": "\b",
    "\\n": "\n",
    "\\r": "\r",
    "\\f": "\f",
    '\\"': '"',
    "\\'": "'",
    "\\\\": "\\",
}


def _decode_token(t: Column) -> Column:
    expr = F.when(
        t.startswith("\\U"), F.decode(F.unhex(F.substring(t, 3, 8)), "utf-32")
    ).when(t.startswith("\\u"), F.decode(F.unhex(F.regexp_replace(t, r"\\u", "")), "utf-16be"))
    for esc, ch in _ECHAR.items():
        expr = expr.when(t == F.lit(esc), F.lit(ch))
    return expr.otherwise(t)


def unescape_string(col: Column) -> Column:
    """Decode string escapes (\\t \\b \\n \\r \\f \\" \\' \\\\ \\uXXXX \\UXXXXXXXX)."""
    tokens = F.regexp_extract_all(col, F.lit(_ESCAPE_TOKENS), F.lit(0))
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(col.contains("\\"), decoded).otherwise(col)


def escape_string(col: Column) -> Column:
    """Escape backslash, double quote, line feed and carriage return for N-Triples."""
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def render_bare(value: Column) -> Column:
    """A term as bare text: IRIs without brackets, '_:label', literal lexical form."""
    return value


def render_nt(value: Column, kind: Column, datatype: Column | None = None,
              lang: Column | None = None) -> Column:
    """A term in N-Triples syntax, so that the text re-reads to the same term."""
    literal = F.concat(F.lit('"'), escape_string(value), F.lit('"'))
    if lang is not None and datatype is not None:
        literal = (
            F.when(lang.isNotNull(), F.concat(literal, F.lit("@"), lang))
            .when(datatype.isNotNull(), F.concat(literal, F.lit("^^<"), datatype, F.lit(">")))
            .otherwise(literal)
        )
    return (
        F.when(kind == "iri", F.concat(F.lit("<"), value, F.lit(">")))
        .when(kind == "bnode", value)
        .otherwise(literal)
    )


def nt_line(s: Column, s_kind: Column, p: Column, o: Column, o_kind: Column,
            o_datatype: Column, o_lang: Column) -> Column:
    """One N-Triples statement line (without the line feed)."""
    return F.concat_ws(
        " ",
        render_nt(s, s_kind),
        render_nt(p, F.lit("iri")),
        render_nt(o, o_kind, o_datatype, o_lang),
        F.lit("."),
    )


def subject_kind(s: Column) -> Column:
    return F.when(s.startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))


def strip_namespace(col: Column, namespace: str) -> Column:
    """Delete every occurrence of ``namespace`` (literal text, not a pattern)."""
    return F.replace(col, F.lit(namespace), F.lit(""))


def mint_compound_iri(cid: Column, namespace: str = vocab.COMPOUND_NS) -> Column:
    """Prepend the compound namespace to a local compound id, unchecked."""
    return F.concat(F.lit(namespace), cid)


def class_id_to_iri(class_id: Column, id_prefix: str = vocab.CHEMONT_ID_PREFIX,
                    iri_prefix: str = vocab.CHEMONT_OBO_PREFIX) -> Column:
    """Rewrite every ``CHEMONTID:`` to the OBO IRI prefix; other ids pass unchanged."""
    return F.replace(class_id, F.lit(id_prefix), F.lit(iri_prefix))


def expand_curie(prefix: Column, local: Column, prefixes: Mapping[str, str]) -> Column:
    """Namespace of ``prefix`` + ``local``; an unknown prefix expands to nothing."""
    table = F.create_map(*[x for kv in prefixes.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.concat(F.coalesce(F.try_element_at(table, prefix), F.lit("")), local)


def dump_url_to_name(url: Column) -> Column:
    """Last '/'-separated segment after trimming trailing '/', with every '.gz' deleted."""
    trimmed = F.regexp_replace(url, "/+$", "")
    return F.replace(F.substring_index(trimmed, "/", -1), F.lit(".gz"), F.lit(""))
