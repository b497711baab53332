"""Fields of classification-service answers.

Validity (one RFC 8259 JSON value) is checked with Python's strict parser, over
Arrow batches, since Spark's JSON reader is lenient (single quotes,
trailing text).  The fields themselves are read natively with ``from_json``, one
call per field so that a malformed field cannot affect the other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Numbers of any length are read; the default refuses an answer that has a long one anywhere.
_ANY_LENGTH = {"maxNumLen": str((1 << 31) - 1)}


def with_json_validity(df: DataFrame, body: str = "body", out: str = "valid") -> DataFrame:
    """``df`` plus a boolean column ``out``: is ``body`` exactly one valid JSON value (white space around it allowed).

    Runs as ``mapInArrow``, so only the bodies become Python text, a few at a time.  Being a whole-relation
    step, it also keeps Catalyst from moving filters on the flag below the check.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.BooleanType(), False)])

    def flag(batches):
        import json

        import pyarrow as pa

        def reject_constant(name):
            raise ValueError(name)

        def is_json(text):
            try:
                json.loads(text or "", parse_constant=reject_constant, parse_int=str)
            except (ValueError, RecursionError):
                return False
            return True

        for batch in batches:
            valid = pa.array([is_json(text.as_py()) for text in batch.column(body)], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns, valid], names=[*batch.schema.names, out])

    return df.mapInArrow(flag, schema)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ids_as_text(body: Column) -> Column:
    """The body with numeric class ids quoted, so that 1.50 stays 1.50.

    A quote within a JSON string is always escaped, so the pattern only meets members.
    """
    return F.regexp_replace(body, r'"chemont_id"(\s*:\s*)(-?[0-9][0-9.eE+-]*)', '"chemont_id"$1"$2"')


def _member(body: Column, name: str, of_type: str, opening: str) -> Column:
    """Member ``name`` of a top-level object, or NULL if its last value is of another type.

    Read as ``of_type``, a value of another type would leave an earlier one in place, so the last value's text is asked too.
    """
    def read(text: Column) -> Column:
        last = F.from_json(text, f"{name} string", _ANY_LENGTH).getField(name)
        return F.when(last.startswith(opening), F.from_json(text, f"{name} {of_type}", _ANY_LENGTH).getField(name))

    return _once(_ids_as_text(body), read)


def json_class_id(body: Column, member: str) -> Column:
    """``chemont_id`` of a member of a top-level object; NULL on any problem.

    Strings give their decoded value, numbers and booleans their JSON text.  Of a
    repeated member the last one counts.
    """
    return _member(body, member, "struct<chemont_id:string>", "{").getField("chemont_id")


def json_direct_parent(body: Column) -> Column:
    """Id of the class right above a compound, as ``json_class_id`` reads it."""
    return json_class_id(body, "direct_parent")


def json_alternative_parents(body: Column) -> Column:
    """The ``chemont_id`` of every element of ``alternative_parents``, all or nothing.

    NULL when the member is missing or not an array, or when any element is
    not an object or lacks a non-null id; ``[]`` stays ``[]``.
    """
    def ids(items: Column) -> Column:
        complete = F.forall(items, lambda x: x.isNotNull() & x.getField("chemont_id").isNotNull())
        return F.when(complete, F.transform(items, lambda x: x.getField("chemont_id")))

    return _once(_member(body, "alternative_parents", "array<struct<chemont_id:string>>", "["), ids)
