"""Importer header names.

Each written column gets an annotated name in the dataset's one-line
header file:

* node id: ``<name>:ID(<Label>)``
* node property: ``<name>:<Type>`` with the type map below; every other
  Spark type is written as lower-case ``string`` (values are never cast,
  only the header names change)
* edge ends: ``:START_ID(<Source>)`` and ``:END_ID(<Target>)``
* edge property: ``<name>`` with no type

Header text is parsed back with :func:`parse_header_fields`, giving each
field's name, type and id space.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark simple type names that have an importer type, and that type's name.
TYPE_NAMES = {
    "string": "String",
    "int": "Int",
    "float": "Float",
    "bigint": "Long",
    "double": "Double",
}

# Importer type names back to the Spark type they read as.
READ_TYPES = {
    "String": "string",
    "Int": "int",
    "Long": "bigint",
    "Float": "float",
    "Double": "double",
}

UNWRITABLE = (T.ArrayType, T.MapType, T.StructType, T.VariantType, T.NullType)


def header_type(dtype: T.DataType) -> str:
    """Importer type for a Spark type; unmapped types give ``string``."""
    return TYPE_NAMES.get(dtype.simpleString(), "string")


def is_mapped(dtype: T.DataType) -> bool:
    return dtype.simpleString() in TYPE_NAMES


def unwritable_columns(schema: T.StructType) -> list[tuple[str, str]]:
    """``(column, type)`` for columns CSV cannot hold: nested, variant, null."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields
            if isinstance(f.dataType, UNWRITABLE)]


def check_writable(df: DataFrame, dataset: str) -> None:
    bad = unwritable_columns(df.schema)
    if bad:
        cols = ", ".join(f"{c} ({t})" for c, t in bad)
        raise TypeError(f"{dataset}: columns cannot be written as CSV fields: {cols}")


def node_header_fields(schema: T.StructType, key: str, label: str,
                       warn: bool = True) -> list[str]:
    """Annotated names of a node table, in column order."""
    out = []
    for f in schema.fields:
        if f.name == key:
            out.append(annotate_node_id(f.name, label))
            continue
        if warn and not is_mapped(f.dataType):
            warnings.warn(f"{f.name}: type {f.dataType.simpleString()} has no importer "
                          "type; annotated as string", stacklevel=2)
        out.append(f"{f.name}:{header_type(f.dataType)}")
    return out


def edge_header_fields(source_label: str, target_label: str,
                       properties: list[str]) -> list[str]:
    """Annotated names of an edge table: both ends, then plain property names."""
    return [f":START_ID({source_label})", f":END_ID({target_label})", *properties]


def column_annotations(df: DataFrame, key: str, label: str) -> DataFrame:
    """One row per column of ``df``: name, position, type, header name, mapped.

    Built from the schema alone; the rows of ``df`` are never read.
    """
    spark = df.sparkSession
    names = node_header_fields(df.schema, key, label, warn=False)
    rows = [(f.name, i + 1, f.dataType.simpleString(), names[i], is_mapped(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "column string, position int, spark_type string, header_name string, mapped boolean")


# name, then optional ``:TYPE`` and optional ``(group)``
_FIELD = r"^(.*?)(?::([A-Za-z_]+)(?:\((.*)\))?)?$"


def field_name(h: Column) -> Column:
    return F.regexp_extract(h, _FIELD, 1)


def field_type(h: Column) -> Column:
    return F.regexp_extract(h, _FIELD, 2)


def field_group(h: Column) -> Column:
    return F.regexp_extract(h, _FIELD, 3)


def parse_header_fields(fields: Column) -> dict[str, Column]:
    """Array columns describing a header given as an array of field texts.

    Returns ``names``, ``types`` (importer type, ``''`` when absent) and
    ``groups`` (id space of ``ID``/``START_ID``/``END_ID`` fields), plus the
    1-based positions ``id_pos``, ``start_pos`` and ``end_pos`` (0 if
    absent) and the ``source_label`` and ``target_label`` of an edge header.
    """
    types = F.transform(fields, field_type)
    groups = F.transform(fields, field_group)
    id_pos = F.array_position(types, "ID")
    start_pos = F.array_position(types, "START_ID")
    end_pos = F.array_position(types, "END_ID")
    return {
        "names": F.transform(fields, field_name),
        "types": types,
        "groups": groups,
        "id_pos": id_pos.cast("int"),
        "start_pos": start_pos.cast("int"),
        "end_pos": end_pos.cast("int"),
        "source_label": F.when(start_pos > 0, F.try_element_at(groups, start_pos.cast("int"))),
        "target_label": F.when(end_pos > 0, F.try_element_at(groups, end_pos.cast("int"))),
    }


def annotate_properties(df: DataFrame, key: str, label: str) -> tuple[DataFrame, dict[str, str]]:
    """Rename every column of a node table to its header name, in one projection.

    The key becomes ``name:ID(Label)`` (see :func:`annotate_node_id`), other
    columns ``name:Type``; unmapped types warn and are annotated ``string``.
    Returns the renamed table and the old-to-new name map. Values are never
    cast.
    """
    names = node_header_fields(df.schema, key, label)
    return df.toDF(*names), dict(zip(df.columns, names))


def annotate_node_id(key: str, label: str) -> str:
    """Header name of a node key: ``name:ID(Label)``, the label's id space."""
    return f"{key}:ID({label})"


def annotate_endpoints(df: DataFrame, source_label: str, target_label: str) -> DataFrame:
    """Rename the first two columns of an edge table to ``:START_ID(Source)``
    and ``:END_ID(Target)``; property columns keep their names."""
    return df.toDF(*edge_header_fields(source_label, target_label, df.columns[2:]))
