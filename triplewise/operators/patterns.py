"""Graph queries: several triple patterns that share variables, over one triple table.

The table is read once, and each triple is marked with the patterns it fits.  Patterns about
one subject are answered together: a grouping by subject finds those that fit all of them, and
only patterns whose other terms are asked for, or shared with other patterns, are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplewise.functions.terms import subject_kind
from triplewise.operators.graph import distinct_rows
from triplewise.session import kept_table, scratch_path


@dataclass(frozen=True)
class Literal:
    """A literal in a pattern; a plain one has neither datatype nor language."""

    text: str
    datatype: str = ""
    lang: str = ""


#: A variable as "?name", an IRI as it is in the triple table, or a literal.
Term = str | Literal
Pattern = tuple[Term, Term, Term]
_PLACES = ("s", "p", "o")


def is_variable(term: Term) -> bool:
    return isinstance(term, str) and term.startswith("?")


def _terms(triples: DataFrame) -> DataFrame:
    """Subject, predicate and object, each as one comparable value; a blank node is one of its file."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    none = F.lit("")
    file = lambda kind: F.when(kind == "bnode", text("file_path")).otherwise(none).alias("file")

    def term(value: str, kind: Column, datatype: Column, lang: Column) -> Column:
        return F.struct(F.col(value).alias("text"), kind.alias("kind"), datatype.alias("datatype"), lang.alias("lang"), file(kind)).alias(value)

    return triples.select(term("s", subject_kind(F.col("s")), none, none), term("p", F.lit("iri"), none, none),
                          term("o", F.col("o_kind"), text("o_datatype"), text("o_lang")))


def _fits(pattern: Pattern) -> Column:
    """Whether a triple has the pattern's constants, and equal terms where a variable is repeated."""
    tests = [F.lit(True)]
    for i, (place, term) in enumerate(zip(_PLACES, pattern)):
        if isinstance(term, Literal):
            tests += [F.col(place)[c] == v for c, v in zip(("text", "kind", "datatype", "lang"), (term.text, "literal", term.datatype, term.lang))]
        elif not is_variable(term):
            tests += [F.col(place)["text"] == term, F.col(place)["kind"] == "iri"]
        elif term in pattern[:i]:
            tests.append(F.col(place) == F.col(_PLACES[pattern.index(term)]))
    return reduce(and_, tests)


def _join(tables: list[DataFrame], needed: set[str]) -> DataFrame:
    """All tables joined by their common columns, connected ones first; columns that nobody needs any more are dropped."""
    tables = list(tables)
    joined = tables.pop(0)
    while tables:
        shares = [len(set(joined.columns) & set(t.columns)) for t in tables]
        following = tables.pop(shares.index(max(shares)))
        common = sorted(set(joined.columns) & set(following.columns))
        joined = joined.join(following, common) if common else joined.crossJoin(following)
        later = needed | {c for t in tables for c in t.columns}
        if not later >= set(joined.columns):
            joined = joined.select([c for c in joined.columns if c in later]).distinct()
    return joined


def match_patterns(triples: DataFrame, patterns: Sequence[Pattern], returned: Sequence[str]) -> DataFrame:
    """One row for each different combination of values of the ``returned`` variables for which every pattern is a triple.

    ``triples`` is a triple table with ``file_path``.  A variable stands for one term throughout; terms are equal if
    text, kind, datatype and language are, blank nodes only within a file.  Patterns without a common variable
    give every combination.  Columns are the variables' names, values as in the triple table.
    """
    uses = Counter(t for p in patterns for t in set(p) if is_variable(t))
    unknown = [v for v in returned if v not in uses]
    if unknown or not patterns:
        raise ValueError(f"no pattern has {', '.join(unknown) or 'any term'}")
    fitting = F.array_compact(F.array(*(F.when(_fits(p), F.lit(i)) for i, p in enumerate(patterns))))
    marked = _terms(triples).withColumn("fits", fitting).where(F.size("fits") > 0)
    marked = kept_table(marked, scratch_path(triples.sparkSession, "patterns"))
    name = lambda variable: variable[1:]

    def bindings(i: int) -> DataFrame:
        columns = {name(t): place for place, t in reversed(list(zip(_PLACES, patterns[i]))) if is_variable(t)}
        fit = marked.where(F.array_contains("fits", i))
        if not columns:  # a pattern of constants only says whether there is any result
            return fit.select(F.lit(True).alias(f" {i}")).limit(1)
        return distinct_rows(fit.select([F.col(place).alias(c) for c, place in columns.items()]))

    tables, about = [], {}
    for i, pattern in enumerate(patterns):
        about.setdefault(pattern[0] if is_variable(pattern[0]) else i, []).append(i)
    for subject, own in about.items():
        if len(own) == 1:
            tables.append(bindings(own[0]))
            continue
        all_fit = [F.bool_or(F.array_contains("fits", i)).alias(f"fits_{i}") for i in own]
        subjects = marked.where(F.arrays_overlap("fits", F.array(*map(F.lit, own)))).groupBy("s").agg(*all_fit)
        tables.append(subjects.where(reduce(and_, (F.col(f"fits_{i}") for i in own))).select(F.col("s").alias(name(subject))))
        asked = lambda i: any(is_variable(t) and t != subject and (uses[t] > 1 or t in returned) for t in patterns[i])
        tables += [bindings(i) for i in own if asked(i)]
    found = _join(tables, {name(v) for v in returned})
    return found.select([F.col(name(v))["text"].alias(name(v)) for v in returned]).distinct()
