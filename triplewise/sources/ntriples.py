"""N-Triples scanner: one statement per line, parsed with JVM regular expressions.

Lines are independent, so the scan needs no shuffle and splits anywhere.  Each
line is a statement, blank or a comment, or it goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplewise.functions.terms import CHARACTER_ESCAPE, unescape_string

_UCHAR = CHARACTER_ESCAPE
IRI = r"<(?:[^\x00-\x20<>\"{}|^`\\]++|" + _UCHAR + r")*+>"
BNODE = r"_:[\p{L}\p{N}_:](?:[\p{L}\p{N}_:.\-·]*[\p{L}\p{N}_:\-·])?"
STRING = r"\"(?:[^\"\\\n\r]++|\\[tbnrf\"'\\]|" + _UCHAR + r")*+\""
LANGTAG = r"@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*"
LITERAL = STRING + r"(?:" + LANGTAG + r"|\^\^" + IRI + r")?"
_WS = r"[ \t]*"

STATEMENT = (
    r"\A" + _WS + r"(" + IRI + r"|" + BNODE + r")" + _WS + r"(" + IRI + r")" + _WS
    + r"(" + IRI + r"|" + BNODE + r"|" + LITERAL + r")" + _WS + r"\." + _WS + r"(?:#[^\r\n]*)?\r?\z"
)
BLANK_OR_COMMENT = r"\A[ \t]*(?:#[^\n]*)?\r?\z"
_LITERAL_PARTS = r"(?s)\A\"(.*)\"(?:@(" + LANGTAG[1:] + r")|\^\^<(.*)>)?\z"

TRIPLE_FIELDS = [
    T.StructField("s", T.StringType()),
    T.StructField("p", T.StringType()),
    T.StructField("o", T.StringType()),
    T.StructField("o_kind", T.StringType()),
    T.StructField("o_datatype", T.StringType()),
    T.StructField("o_lang", T.StringType()),
]


def _iri_value(term):
    return F.substring(term, F.lit(2), F.length(term) - F.lit(2))


def parse_term(term, allow_literal: bool = True):
    """Split one N-Triples term into (value, kind, datatype, lang) columns."""
    first = F.substring(term, 1, 1)
    kind = F.when(first == "<", F.lit("iri")).when(first == "_", F.lit("bnode"))
    if allow_literal:
        kind = kind.otherwise(F.lit("literal"))
    lexical = F.regexp_extract(term, _LITERAL_PARTS, 1)
    lang = F.nullif(F.regexp_extract(term, _LITERAL_PARTS, 2), F.lit(""))
    dtype = F.nullif(F.regexp_extract(term, _LITERAL_PARTS, 3), F.lit(""))
    value = (
        F.when(first == "<", _iri_value(term))
        .when(first == "_", term)
        .otherwise(unescape_string(lexical))
    )
    is_lit = first == '"'
    return value, kind, F.when(is_lit, dtype), F.when(is_lit, lang)


def scan_ntriples(lines: DataFrame) -> DataFrame:
    """Every line that is exactly one N-Triples statement, as a triple row.

    Spaces and tabs may surround terms, the final '.' may follow the object
    directly, and a trailing carriage return is allowed.  Literal escapes are
    decoded; IRIs are kept as written.  Columns: line_id, file_path, s, p, o,
    o_kind, o_datatype, o_lang.
    """
    # One match gives all terms: only the last can hold the character between them.  Exploding what matches,
    # rather than filtering by it, keeps Spark from matching each line twice.
    marked = F.array_remove(F.array(F.regexp_replace("line", STATEMENT, "$1\x01$2\x01$3")), F.col("line"))
    terms = lines.select("line_id", "file_path", F.explode(marked).alias("__m"))
    terms = terms.select("line_id", "file_path", F.split("__m", "\x01", 3).alias("__t"))
    stmt = terms.select("line_id", "file_path", *(F.col("__t")[i].alias(c) for i, c in enumerate(("__s", "__p", "__o"))))
    s_val, _, _, _ = parse_term(F.col("__s"), allow_literal=False)
    o_val, o_kind, o_dt, o_lang = parse_term(F.col("__o"))
    return stmt.select(
        F.col("line_id").cast("bigint").alias("line_id"),
        "file_path",
        s_val.alias("s"),
        _iri_value(F.col("__p")).alias("p"),
        o_val.alias("o"),
        o_kind.alias("o_kind"),
        o_dt.alias("o_datatype"),
        o_lang.alias("o_lang"),
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither a statement, blank, white space only nor a comment."""
    return lines.where(~F.col("line").rlike(STATEMENT) & ~F.col("line").rlike(BLANK_OR_COMMENT)).select(
        F.col("line_id").cast("bigint").alias("line_id"),
        "file_path",
        F.col("line_no").cast("bigint").alias("line_no"),
        "line",
    )


# Reference SQL (DuckDB, RE2 syntax): link lines that are neither a statement nor blank or a comment.
_SQL_IRI = r'<(?:[^\x00-\x20<>"{}|^`\\]|' + CHARACTER_ESCAPE + ')*>'
_SQL_BNODE = r"_:[\pL\pN_:](?:[\pL\pN_:.\-·]*[\pL\pN_:\-·])?"
_SQL_LIT = r'"(?:[^"\\\n\r]|\\[tbnrf"' + "'" + r'\\]|' + CHARACTER_ESCAPE + r')*"(?:@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*|\^\^' + _SQL_IRI + r")?"
_SQL_STATEMENT = (
    r"^[ \t]*(?:" + _SQL_IRI + "|" + _SQL_BNODE + r")[ \t]*" + _SQL_IRI + r"[ \t]*(?:" + _SQL_IRI + "|"
    + _SQL_BNODE + "|" + _SQL_LIT + r")[ \t]*\.[ \t]*(?:#[^\r\n]*)?\r?$"
)
QUARANTINE_LINK_LINES_SQL = (
    "select line_id, file_path, line_no, line from link_lines "
    "where not regexp_full_match(line, '" + _SQL_STATEMENT.replace("'", "''") + "', 's') "
    "and not regexp_full_match(line, '" + r"[ \t]*(?:#[^\n]*)?\r?" + "', 's')"
)

# Reference SQL (DuckDB): the 20 compounds discussed by most articles of release 2025-05 (IRI objects).
TOP_DISCUSSED_COMPOUNDS_SQL = (
    "with st as (select regexp_extract(line, '" + _SQL_STATEMENT.replace("'", "''").replace(
        r"^[ \t]*(?:", r"^[ \t]*(", 1) + "', 1) as s_term, line from link_lines "
    "where starts_with(file_path, '/rdf/forum/DiseaseChem/PMID_CID/2025-05/') "
    "and regexp_full_match(line, '" + _SQL_STATEMENT.replace("'", "''") + "', 's')), "
    "parts as (select s_term, regexp_extract(line, '" + (r"(<[^>]*>)[ \t]*(<[^>]*>)[ \t]*\.[ \t]*(?:#[^\r\n]*)?\r?$") + "', 1) as p_term, "
    "regexp_extract(line, '" + (r"(<[^>]*>)[ \t]*\.[ \t]*(?:#[^\r\n]*)?\r?$") + "', 1) as o_term from st), "
    "d as (select distinct s_term, o_term from parts where p_term = '<http://purl.org/spar/cito/discusses>' and o_term <> ''), "
    "c as (select substr(o_term, 2, length(o_term) - 2) as cid, count(*)::bigint as articles from d group by 1) "
    "select (row_number() over (order by articles desc, cid))::int as rank, cid, articles from c "
    "order by articles desc, cid limit 20"
)
