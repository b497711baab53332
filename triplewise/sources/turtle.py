"""Turtle files held as lines, read into the triple table.

A file is cut into chunks of lines, each read by one task.  What a task needs to know of
the lines before its own is small: whether they end inside a long string, the declarations
in force, and the chunk in which a statement still open began.  A first pass over the
chunks notes these, a second one reads all whole statements, and the few statements that
run over a chunk's end are put together and read last.  So lines are shuffled once, by file
and chunk, and a file of any length is read by many tasks.  So is a long list of objects: each
chunk reads those within it, and only their subject and predicate are found last.

Triples that nobody wants can be dropped while reading, by predicate and by a filter of objects.

All of Turtle 1.1 is read.  Blank nodes get labels that are distinct across files.
A relative IRI stays relative where its file declares no base.
"""

from __future__ import annotations

import hashlib
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplewise import vocab
from triplewise.functions import key_filter
from triplewise.operators.ordered import carry_forward
from triplewise.session import kept_table, scratch_path
from triplewise.sources.lines import files_lines
from triplewise.sources.turtle_grammar import StatementReader, TurtleError, declare, outline, tokenize

log = logging.getLogger(__name__)

# Tasks get this code with the job, so executors need no copy of the library.
for _module in (__name__, StatementReader.__module__, vocab.__name__, key_filter.__name__):
    cloudpickle.register_pickle_by_value(sys.modules[_module])

# Lines that one task reads at a time; their tokens take about ten times the memory of the text.
CHUNK_LINES = 1 << 13
# Invalid files named in the log.
LOGGED_FILES = 20

_OPEN_QUOTES = ("", '"""', "'''")
_OUTLINE = (
    "file_path string, chunk bigint, quotes array<string>, ends array<boolean>, opens array<boolean>, "
    "declarations array<string>"
)
_ENTRY = "file_path string, chunk bigint, quotes string, names string, declaration string, since bigint"
_TRIPLE = ["s", "p", "o", "o_kind", "o_datatype", "o_lang"]
# A row is a triple, a declaration (s, p), an error, text of a statement that began in chunk `since`, an object
# of a list that runs over a chunk's end (s names its place), or such a place (o) with its subject and predicate.
_READ = (
    "file_path string, kind string, line_no bigint, s string, p string, o string, o_kind string, "
    "o_datatype string, o_lang string, since bigint, chunk bigint, text string, names string"
)
_READ_COLUMNS = [c.split()[0] for c in _READ.split(", ")]
_READ_TYPES = pa.schema([(c, pa.int64() if c in ("line_no", "since", "chunk") else pa.string()) for c in _READ_COLUMNS])


def _lines_in_order(table: pa.Table) -> tuple[str, list[int]]:
    """The chunk's text and the number of each of its lines."""
    table = table.select(["line_no", "line"]).sort_by("line_no")
    return "\n".join(line or "" for line in table["line"].to_pylist()), table["line_no"].to_pylist()


def _outline(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """What the chunk passes on, for each kind of long string that it may start in."""
    text, _ = _lines_in_order(table)
    found = []
    for quotes in _OPEN_QUOTES:
        if quotes and quotes not in text:
            found.append((quotes, False, False, ""))
            continue
        still_open, ends, opens, words = outline(text, quotes)
        found.append((still_open, ends, opens, " ".join(words)))
    columns = [pa.array([list(values)]) for values in zip(*found)]
    return pa.table([pa.array([key[0].as_py()]), pa.array([key[1].as_py()]), *columns],
                    names=["file_path", "chunk", "quotes", "ends", "opens", "declarations"])


def _entries(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The state in which each chunk of a file starts, from the outlines of those before it."""
    quotes, since, names, cut = "", None, {}, []
    rows = []
    for row in table.sort_by("chunk").to_pylist():
        rows.append({"file_path": row["file_path"], "chunk": row["chunk"], "quotes": quotes,
                     "names": json.dumps(names), "declaration": " ".join(cut), "since": since})
        i = _OPEN_QUOTES.index(quotes)
        cut = declare(cut + [word for _, word, _ in tokenize(row["declarations"][i])[0]], names)
        quotes = row["quotes"][i]
        if row["ends"][i] or since is None:
            since = row["chunk"] if row["opens"][i] else None
    return pa.Table.from_pylist(rows, pa.schema([
        ("file_path", pa.string()), ("chunk", pa.int64()), ("quotes", pa.string()), ("names", pa.string()),
        ("declaration", pa.string()), ("since", pa.int64())]))


def _node_scope(file_path: str) -> str:
    return "_:b" + hashlib.md5(file_path.encode()).hexdigest()


@dataclass(frozen=True)
class Wanted:
    """Which triples to keep: those with one of the ``predicates`` and an object that ``objects`` may hold; None wants all."""

    predicates: frozenset[str] | None = None
    objects: Broadcast[np.ndarray] | None = None

    def among(self, triples: list[tuple]) -> list[tuple]:
        """The wanted ones; a predicate of None is yet to be found."""
        if self.predicates is not None:
            triples = [t for t in triples if t[1] in self.predicates or t[1] is None]
        if self.objects is not None and triples:
            held = key_filter.may_hold(self.objects.value, [t[2] for t in triples])
            triples = [t for t, h in zip(triples, held.tolist()) if h]
        return triples


def _table(file_path: str, rows: list[dict], triples: list[tuple]) -> pa.Table:
    columns = {c: [row.get(c) for row in rows] for c in _READ_COLUMNS} | {"file_path": [file_path] * len(rows)}
    kinds = ["object" if t[1] is None else "triple" for t in triples]
    values = dict(zip(_TRIPLE, zip(*triples))) | {"file_path": [file_path] * len(triples), "kind": kinds}
    empty = [None] * len(triples)
    return pa.concat_tables([pa.table(columns, schema=_READ_TYPES),
                             pa.table({c: values.get(c, empty) for c in _READ_COLUMNS}, schema=_READ_TYPES)])


def _read_statements(file_path: str, text: str, tokens: list, names: dict, part: str, numbers: list[int]):
    """(declarations and first error, triples) of the whole statements in ``tokens``, up to the first error."""
    reader = StatementReader(names, _node_scope(file_path), part)
    rows = []
    try:
        reader.read(tokens)
    except TurtleError as error:
        rows.append({"kind": "error", "line_no": numbers[text.count("\n", 0, error.position)]})
    rows += [{"kind": "prefix", "s": label, "p": namespace, "line_no": numbers[text.count("\n", 0, position)]}
             for label, namespace, position in reader.prefixes]
    return rows, reader.triples


# Names the place of a list's objects in the text that is left of its statement.
_PLACE = "place:\uffff"


def _part_rows(file_path: str, text: str, tokens: list, start: int, end: int, names: dict, place: str, numbers: list[int]):
    """(rows, objects) of a piece of a statement, ``text`` from ``start`` to ``end``, that goes on in other chunks.

    If a list of objects fills several lines of it, those between the first and the last comma are read
    here, and the rest of the text has one object in their place.
    """
    line = lambda position: numbers[text.count("\n", 0, position)]
    marks = [i for i, (kind, word, _) in enumerate(tokens) if kind == "mark" and word != "," and i < len(tokens) - 1]
    commas = [i for i, token in enumerate(tokens) if token[:2] == ("mark", ",") and i > (marks[-1] if marks else -1)]
    first, last = (tokens[commas[0]][2], tokens[commas[-1]][2]) if commas else (start, start)
    if line(first) == line(last):
        return [{"kind": "part", "text": text[start:end], "line_no": line(start)}], []
    hole = ("iri", f"<{_PLACE}{place}>", first)
    listed = [hole, hole, *tokens[commas[0] + 1 : commas[-1]], ("mark", ".", last)]
    rows, objects = _read_statements(file_path, text, listed, names, place, numbers)
    rows += [{"kind": "part", "text": f"{text[start:first]} , <{_PLACE}{place}>", "line_no": line(start)},
             {"kind": "part", "text": text[last:end], "line_no": line(last)}]
    return rows, [(s, None, *o) for s, _, *o in objects]


def _chunk_reader(wanted: Wanted) -> Callable[[tuple[pa.Scalar, ...], pa.Table, pa.Table], pa.Table]:
    def read_chunk(key: tuple[pa.Scalar, ...], lines: pa.Table, entry: pa.Table) -> pa.Table:
        """All statements that lie within the chunk, and what is left of those that do not."""
        file_path, chunk = key[0].as_py(), key[1].as_py()
        state = entry.to_pylist()[0]
        text, numbers = _lines_in_order(lines)
        tokens, _ = tokenize(text, state["quotes"])
        names = json.loads(state["names"])
        stops = [i for i, token in enumerate(tokens) if token[:2] == ("mark", ".")]
        rows, objects, first = [], [], 0
        if state["since"] is not None:
            first = stops[0] + 1 if stops else len(tokens)
            end = tokens[first - 1][2] + 1 if stops else len(text)
            found, objects = _part_rows(file_path, text, tokens[:first], 0, end, names, f"{chunk}-a", numbers)
            rows += [row | {"since": state["since"]} for row in found]
            declare(state["declaration"].split() + [word for _, word, _ in tokens[:first]], names)
        last = max(first, stops[-1] + 1 if stops else 0)
        found, triples = _read_statements(file_path, text, tokens[first:last], names, str(chunk), numbers)
        rows += found
        if last < len(tokens):
            found, more = _part_rows(file_path, text, tokens[last:], tokens[last][2], len(text), names, f"{chunk}-b", numbers)
            rows += [row | {"since": chunk, "names": json.dumps(names)} for row in found]
            objects += more
        return _table(file_path, [row | {"chunk": chunk} for row in rows], wanted.among(triples + objects))

    return read_chunk


def _part_reader(wanted: Wanted) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    def read_parted(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        """What is left of the statement that runs over the end of chunk ``since``."""
        rows = parts.sort_by([("chunk", "ascending"), ("line_no", "ascending")]).to_pylist()
        text = "\n".join(row["text"] for row in rows)
        numbers = [row["line_no"] + i for row in rows for i in range(row["text"].count("\n") + 1)]
        tokens, _ = tokenize(text)
        file_path, since = key[0].as_py(), key[1].as_py()
        names = json.loads(next(row["names"] for row in rows if row["names"]))
        found, triples = _read_statements(file_path, text, tokens, names, f"{since}-end", numbers)
        places = [{"kind": "place", "s": t[0], "p": t[1], "o": t[2]} for t in triples if t[2].startswith(_PLACE)]
        return _table(file_path, found + places, wanted.among([t for t in triples if not t[2].startswith(_PLACE)]))

    return read_parted


def _read(lines: DataFrame, wanted: Wanted = Wanted()) -> DataFrame:
    """Wanted triples, declarations and errors of all files; written once, as each is asked for separately."""
    spark = lines.sparkSession
    number = F.col("line_no").cast("bigint")
    chunks = lines.select("file_path", number.alias("line_no"), "line",
                          F.floor(number / CHUNK_LINES).alias("chunk")).groupBy("file_path", "chunk")
    entries = chunks.applyInArrow(_outline, _OUTLINE).groupBy("file_path").applyInArrow(_entries, _ENTRY)
    read = chunks.cogroup(entries.groupBy("file_path", "chunk")).applyInArrow(_chunk_reader(wanted), _READ)
    read = kept_table(read, scratch_path(spark, "turtle"))
    parts = read.where(F.col("kind") == "part")
    if parts.isEmpty():
        return read
    parted = kept_table(parts.groupBy("file_path", "since").applyInArrow(_part_reader(wanted), _READ), scratch_path(spark, "turtle-parted"))
    places = parted.where(F.col("kind") == "place").select("file_path", F.col("o").alias("s"), F.col("s").alias("about"), F.col("p").alias("verb"))
    if wanted.predicates is not None:
        places = places.where(F.col("verb").isin(list(wanted.predicates)))
    listed = read.where(F.col("kind") == "object").join(places, ["file_path", "s"])
    listed = listed.withColumns({"kind": F.lit("triple"), "s": F.col("about"), "p": F.col("verb")}).select(_READ_COLUMNS)
    return read.where(~F.col("kind").isin("part", "object")).unionByName(parted.where(F.col("kind") != "place")).unionByName(listed)


def _file_errors(read: DataFrame) -> DataFrame:
    return read.where(F.col("kind") == "error").groupBy("file_path").agg(F.min("line_no").alias("line_no"))


def file_prefixes(lines: DataFrame) -> DataFrame:
    """Prefix declarations of each file, up to its first error: (file_path, prefix, namespace, line_no)."""
    found = _read(lines).where(F.col("kind") == "prefix")
    return found.select("file_path", F.col("s").alias("prefix"), F.col("p").alias("namespace"), "line_no")


def quarantine_turtle_files(lines: DataFrame, files: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """Files that are not valid Turtle, with the first line where no valid continuation exists."""
    return _file_errors(_read(files_lines(lines, files)))


def scan_turtle_with_errors(lines: DataFrame, files: DataFrame | Sequence[str] | None = None, wanted: Wanted = Wanted()):
    """(triples, errors): the wanted triples of the valid files, and the first bad line of each other file."""
    read = _read(files_lines(lines, files), wanted)
    errors = _file_errors(read)
    triples = read.where(F.col("kind") == "triple").select("file_path", *_TRIPLE)
    if not errors.isEmpty():
        triples = triples.join(errors.select("file_path"), "file_path", "left_anti")
    return triples, errors


def scan_turtle(lines: DataFrame, files: DataFrame | Sequence[str] | None = None, predicates: Sequence[str] | None = None,
                objects: Broadcast[np.ndarray] | None = None) -> DataFrame:
    """Triples of Turtle files held as lines: (file_path, s, p, o, o_kind, o_datatype, o_lang).

    Prefixes apply only inside their file; object and predicate lists give one row per object.
    A file with a syntax error gives no rows and is logged with its first bad line
    (see :func:`quarantine_turtle_files` for the table of them).

    With ``predicates`` only their triples are read, and with ``objects``, a filter made by
    ``functions.key_filter``, most of those with other objects are left out; what is left out is never written.
    """
    wanted = Wanted(None if predicates is None else frozenset(predicates), objects)
    triples, errors = scan_turtle_with_errors(lines, files, wanted)
    for row in errors.orderBy("file_path").take(LOGGED_FILES):
        log.warning("not valid Turtle, not read: %s (line %s)", row["file_path"], row["line_no"])
    return triples


# ---------------------------------------------------------------------------
# Fast path for regular dumps.

_IRI = r"<[^\x00-\x20<>\"{}|^`\\]*>"
_LABEL = r"(?:\p{L}(?:[\p{L}\p{N}_\-·.]*[\p{L}\p{N}_\-·])?)?"
_PREFIXED = _LABEL + r":(?:[\p{L}\p{N}_:](?:[\p{L}\p{N}_\-·.:]*[\p{L}\p{N}_\-·:])?)?"
_REST = r"\s*(?:#[^\r\n]*)?\z"
_TERM = r"(" + _IRI + r"|" + _PREFIXED + r")"
_STATEMENT = r"\A\s*" + _TERM + r"\s+(" + _IRI + r"|" + _PREFIXED + r"|a)\s+" + _TERM + r"\s+([.,])" + _REST
_MORE = r"\A\s*" + _TERM + r"\s+([.,])" + _REST
_DECLARATION = r"\A\s*(?:@prefix|(?i:prefix))\s+(" + _LABEL + r"):\s*(" + _IRI + r")\s*(\.?)" + _REST


class IrregularDumpError(ValueError):
    """A file given to the fast dump reader is not a regular dump."""


def _full_iri(term, prefixes):
    label = F.substring_index(term, ":", 1)
    namespace = F.get(F.filter(prefixes, lambda x: x["label"] == label), F.lit(0))["namespace"]
    return (
        F.when(term.startswith("<"), F.btrim(term, F.lit("<>")))
        .when(term == "a", F.lit(vocab.RDF_TYPE))
        .otherwise(F.concat(namespace, F.substring(term, F.length(label) + 2, F.length(term))))
    )


def _fields(line, pattern, count: int):
    """The groups of ``pattern`` as an array, from one match of the line; NULL where it does not match."""
    marked = F.regexp_replace(line, pattern, "\x01".join(f"${i}" for i in range(1, count + 1)))
    return F.when(marked != line, F.split(marked, "\x01"))


def _regular_lines(lines: DataFrame) -> DataFrame:
    """Each line with its triple, the mark that ends it, and whether a regular file can hold it there."""
    line = F.col("line")
    number = F.col("line_no").cast("bigint")
    declared = _fields(line, _DECLARATION, 3)
    told = lines.where(~line.rlike(r"\A" + _REST)).select(
        "file_path", number.alias("line_no"), F.floor(number / CHUNK_LINES).alias("chunk"),
        F.when((declared[2] == ".") == F.ltrim(line).startswith("@"), declared).alias("declared"), _fields(line, _STATEMENT, 4).alias("whole"),
        _fields(line, _MORE, 2).alias("more"),
    )
    pair = F.struct(F.col("declared")[0].alias("label"), F.btrim(F.col("declared")[1], F.lit("<>")).alias("namespace"))
    prefixes = told.where(F.col("declared").isNotNull()).groupBy("file_path").agg(
        F.collect_list(pair).alias("prefixes"), F.max("line_no").alias("declared_to"),
        (F.count_distinct(F.col("declared")[0]) < F.count(F.lit(1))).alias("twice"),
    )
    named = told.join(prefixes, "file_path", "left")
    known = F.coalesce("prefixes", F.array().cast("array<struct<label:string,namespace:string>>"))
    terms = named.select(
        "file_path", "line_no", "chunk", F.col("declared").isNotNull().alias("is_declaration"),
        F.col("more").isNotNull().alias("is_more"),
        _full_iri(F.col("whole")[0], known).alias("s"), _full_iri(F.col("whole")[1], known).alias("p"),
        _full_iri(F.coalesce(F.col("whole")[2], F.col("more")[0]), known).alias("o"),
        F.coalesce(F.col("whole")[3], F.col("more")[1]).alias("mark"),
        (F.coalesce("twice", F.lit(False)) | (F.col("declared").isNull() & (F.col("line_no") < F.col("declared_to"))))
        .alias("misplaced"),
    )
    subject = F.when(~F.col("is_more"), F.struct("s", "p"))
    after = carry_forward(terms, ["file_path"], "chunk", ["line_no"], {"before": F.col("mark"), "about": subject})
    s, p = (F.when(F.col("is_more"), F.col("about")[c]).otherwise(F.col(c)) for c in "sp")
    goes_on = F.coalesce(F.col("before") == ",", F.lit(False))
    readable = s.isNotNull() & p.isNotNull() & F.col("o").isNotNull() & (F.col("is_more") == goes_on)
    return after.select("file_path", "line_no", s.alias("s"), p.alias("p"), "o", "mark",
                        (~F.coalesce("misplaced", F.lit(False)) & (F.col("is_declaration") | readable)).alias("regular"))


def scan_regular_dump(lines: DataFrame, files: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """Fast read of regular IRI-only dumps: one triple per statement line.

    A regular file has prefix declarations at the top, one a line, then lines
    ``S P O .`` or ``S P O ,`` continued by object lines, comments and blank
    lines, and no literal, blank node, escape, ``@base`` or label declared twice.  Any
    other file could be misread, so the job fails naming the first such file
    before returning rows.  Columns: file_path, s, p, o.
    """
    read = kept_table(_regular_lines(files_lines(lines, files)), scratch_path(lines.sparkSession, "regular-dump"))
    last = F.max_by("mark", F.when(F.col("mark").isNotNull(), F.col("line_no")))
    irregular = read.groupBy("file_path").agg(
        F.min(F.when(~F.col("regular"), F.col("line_no"))).alias("line_no"), (last == ",").alias("unfinished")
    ).where(F.col("line_no").isNotNull() | F.col("unfinished"))
    for row in irregular.orderBy("file_path").take(1):
        raise IrregularDumpError(f"not a regular dump: {row['file_path']} (line {row['line_no'] or 'last'})")
    return read.where(F.col("mark").isNotNull()).select("file_path", "s", "p", "o")


# Reference SQL (DuckDB): prefix declarations of every Turtle line table.
FILE_PREFIXES_SQL = r"""
with lines as (
  select file_path, line_no, line from key_shard_lines
  union all select file_path, line_no, line from reference_type_lines
  union all select file_path, line_no, line from manifest_lines
), pats as (
  select '^\s*@prefix\s+([A-Za-z][A-Za-z0-9_.\-]*)?:\s*<([^<>"{}|^`\\\x00-\x20]*)>\s*\.\s*(?:#[^\r\n]*)?\s*$' as at_form,
         '^\s*(?i:PREFIX)\s+([A-Za-z][A-Za-z0-9_.\-]*)?:\s*<([^<>"{}|^`\\\x00-\x20]*)>\s*(?:#[^\r\n]*)?\s*$' as sparql_form
), decl as (
  select file_path, line_no, case when regexp_matches(line, at_form) then at_form else sparql_form end as pat, line
  from lines, pats
  where regexp_matches(line, at_form) or regexp_matches(line, sparql_form)
)
select file_path, regexp_extract(line, pat, 1) as prefix, regexp_extract(line, pat, 2) as namespace, line_no
from decl
"""
