"""JSON columns: member extraction, parsing under a declared or inferred schema, and
flattening of nested structs into columns.

Parsing runs in Spark's JSON functions. Validity is checked with ``try_parse_json`` so
a document with trailing garbage counts as malformed. Only ``json_member``, whose result
is JSON text as written, re-reads rows with literals that Spark would re-render (see
``functions.jsontext``) in an Arrow-batched helper; every other row passes NULL to it.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from loomwork.functions import jsontext
from loomwork.functions.jsontext import NONCANONICAL_JSON, member_text

# The row helpers travel to the Python workers by value, so executors need only
# pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(jsontext)


class FlattenCollision(ValueError):
    """Two flattened columns would get the same name."""


def _valid_object(c: Column) -> Column:
    # try_parse_json ignores text after a complete value. Put in an array the text must
    # be exactly one element, and as a member's value it must leave the object closed.
    opened = F.startswith(F.ltrim(c, F.lit(" \t\n\r")), F.lit("{"))
    listed = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    single = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return opened & single & F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull()


def _json_path(path: Sequence[str]) -> str:
    """A JSON path addressing members by exact name, dots and spaces included."""
    return "$" + "".join("['" + step.replace("'", "\\'") + "']" for step in path)


def _needs_exact(c: Column) -> Column:
    return c.rlike(NONCANONICAL_JSON)


def json_member(df: DataFrame, col: str, key: str, out: str) -> DataFrame:
    """Replace JSON text ``col`` by the compact JSON text of its top-level member
    ``key`` (a string member without quotes); NULL when the text is NULL, malformed,
    not an object or lacks the member."""

    @F.pandas_udf(StringType())
    def exact_member(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else member_text(t, key))

    c = F.col(col)
    builtin = F.get_json_object(c, _json_path([key]))
    exact = exact_member(F.when(_needs_exact(c), c))
    value = F.when(_valid_object(c), F.when(_needs_exact(c), exact).otherwise(builtin))
    cols = [value.alias(out) if name == col else F.col(name) for name in df.columns]
    return df.select(*cols)


# A number outside strings, with everything since the number before it.
_BARE_NUMBER = r'(?s)\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def _as_text(t: DataType) -> DataType:
    if isinstance(t, StructType):
        return StructType([StructField(f.name, _as_text(f.dataType), True) for f in t.fields])
    return StringType()


def parse_json_exact(c: Column, schema: StructType) -> Column:
    """``from_json`` under ``schema`` (NULL for malformed or non-object text), with
    string leaves holding a string's content or a number exactly as written.

    Spark re-renders numbers it reads into text, so text leaves are read from a copy of
    the document whose numbers are quoted, all others from the document itself. An array
    or object under a text leaf is given as Spark renders it.
    """
    # Address fields by position, since names may differ only by case.
    renamed = _positional(schema, [0])
    typed = F.from_json(c, schema).cast(renamed)
    texts = _as_text(schema)
    quoted = F.from_json(F.regexp_replace(c, _BARE_NUMBER, '$1"$2"'), texts).cast(_as_text(renamed))

    def rebuild(node: Column, text: Column, st: StructType) -> Column:
        fields = []
        for f in st.fields:
            own, written = node.getField(f.name), text.getField(f.name)
            if isinstance(f.dataType, StructType):
                own = F.when(own.isNotNull(), rebuild(own, written, f.dataType))
            elif isinstance(f.dataType, StringType):
                own = F.when(own.rlike(r"^[\[{]"), own).otherwise(written)
            fields.append(own.alias(f.name))
        return F.struct(*fields)

    return F.when(_valid_object(c), rebuild(typed, quoted, renamed).cast(schema))


def json_expand(df: DataFrame, col: str, schema: StructType, member: str | None = None) -> DataFrame:
    """Parse ``col`` under ``schema``, lift the fields of ``member`` (or of the whole
    document) into columns and drop ``col``. Field names match case-sensitively."""
    full = StructType([StructField(member, schema)]) if member else schema
    parsed = parse_json_exact(F.col(col), full)
    node = parsed.getField(member) if member else parsed
    others = [F.col(n) for n in df.columns if n != col]
    return df.select(*others, *[node.getField(f.name).alias(f.name) for f in schema.fields])


def infer_json_schema(df: DataFrame, col: str) -> StructType:
    """One schema merged from every non-NULL value of ``col`` that is a JSON object.

    Each task folds its documents' shapes with ``schema_of_variant_agg`` and the
    partial shapes merge like any aggregate, so no copy of the column is staged and
    nothing but the small merged shape reaches the driver. The variant shape is then
    mapped to the usual JSON typing: integers as bigint, other numbers as double,
    values of mixed kinds (and members that are always null) as text, arrays and
    objects as arrays and structs. Names are case-sensitive.
    """
    c = F.col(col)
    shape = df.where(_valid_object(c)).agg(F.schema_of_variant_agg(F.try_parse_json(c))).first()[0]
    if not shape or not shape.startswith("OBJECT"):
        return StructType([])
    return _json_types(DataType.fromDDL(_variant_shape_to_ddl(shape)))


# Type words of a variant shape and their replacements in a Spark type string.
_SHAPE_WORDS = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}


def _variant_shape_to_ddl(shape: str) -> str:
    """Rename variant type words outside back-quoted names."""
    out, i = [], 0
    while i < len(shape):
        ch = shape[i]
        if ch == "`":
            j = i + 1
            while j < len(shape):
                if shape[j] == "`" and shape[j + 1 : j + 2] == "`":
                    j += 2
                    continue
                if shape[j] == "`":
                    break
                j += 1
            out.append(shape[i : j + 1])
            i = j + 1
        elif ch.isalpha():
            j = i
            while j < len(shape) and (shape[j].isalnum() or shape[j] == "_"):
                j += 1
            word = shape[i:j]
            # A word followed by ':' is a member name, not a type.
            is_name = shape[j : j + 1] == ":"
            out.append(word if is_name else _SHAPE_WORDS.get(word, word))
            i = j
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def _json_types(t):
    """Fractional decimals become double; integral decimals that fit become bigint."""
    if isinstance(t, StructType):
        return StructType([StructField(f.name, _json_types(f.dataType), True) for f in t.fields])
    if isinstance(t, ArrayType):
        return ArrayType(_json_types(t.elementType), True)
    if isinstance(t, DecimalType):
        if t.scale > 0:
            return DoubleType()
        return LongType() if t.precision <= 18 else t
    if isinstance(t, (IntegerType, ShortType, ByteType)):
        return LongType()
    if isinstance(t, FloatType):
        return DoubleType()
    return t


def _leaves(st: StructType, prefix: tuple[str, ...]) -> list[tuple[tuple[str, ...], StructField]]:
    out = []
    for f in st.fields:
        if isinstance(f.dataType, StructType):
            out += _leaves(f.dataType, prefix + (f.name,))
        else:
            out.append((prefix + (f.name,), f))
    return out


def _positional(st: StructType, counter: list[int]) -> StructType:
    """The same struct with every field renamed ``_p<n>``, so fields whose names
    differ only by case can be addressed."""
    fields = []
    for f in st.fields:
        counter[0] += 1
        t = _positional(f.dataType, counter) if isinstance(f.dataType, StructType) else f.dataType
        fields.append(StructField(f"_p{counter[0]}", t, True))
    return StructType(fields)


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by one column per leaf, named by its path joined
    with ``sep``, depth first. Arrays stay whole. Raises ``FlattenCollision`` when
    two output names are identical (names differing only by case are both kept)."""
    out_cols: list[Column] = []
    names: list[str] = []
    for f in df.schema.fields:
        if not isinstance(f.dataType, StructType):
            out_cols.append(F.col(f"`{f.name}`"))
            names.append(f.name)
            continue
        renamed = _positional(f.dataType, [0])
        node = F.col(f"`{f.name}`").cast(renamed)
        for (path, _), (ppath, _) in zip(_leaves(f.dataType, (f.name,)), _leaves(renamed, ("",))):
            expr = node
            for step in ppath[1:]:
                expr = expr.getField(step)
            name = sep.join(path)
            out_cols.append(expr.alias(name))
            names.append(name)
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise FlattenCollision(f"flattened names collide: {sorted(dupes)}")
    return df.select(*out_cols)


def parse_and_flatten(df: DataFrame, col: str, schema: StructType | None = None) -> DataFrame:
    """Parse ``col`` under ``schema`` (inferred from all values when omitted) and
    flatten it into ``<col>_<path>`` columns in place of ``col``."""
    schema = schema or infer_json_schema(df, col)
    parsed = df.withColumn(col, parse_json_exact(F.col(col), schema))
    return flatten_structs(parsed)


def member_present(c: Column | str, path: Sequence[str]) -> Column:
    """True when the JSON text parses and the member at ``path`` exists and is not
    JSON null."""
    col = F.col(c) if isinstance(c, str) else c
    v = F.try_parse_json(col)
    got = F.try_variant_get(v, _json_path(path), "variant")
    ok = _valid_object(col) & got.isNotNull() & ~F.is_variant_null(got)
    return F.coalesce(ok, F.lit(False))
