"""Strict JSON parsing with ``from_json``.

A document is valid against a schema if it is exactly one JSON object in which every declared field is missing, null or
of its declared type. Integers must be in-range JSON integers and timestamps must match ``yyyy-MM-dd HH:mm:ss``. String
fields accept any value and preserve numbers exactly as written. For duplicate keys the last value is used, and
undeclared keys are ignored.
"""

import secrets
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    forall,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    regexp_replace,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from hustings.functions.times import parse_vote_time
from hustings.schemas import BOOLEAN, TEXT, TIMESTAMP, struct

# Internal keys and markers include a random per-process token so that input cannot spoof them.
_SENTINEL = secrets.token_hex(16)
_ITEMS, _END, _ERROR = (f"{name}_{_SENTINEL}" for name in ("items", "end", "error"))
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _ERROR,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Matches how Spark renders a float, or a value that may contain one, in a string field.
_REFORMATTED_PATTERN = r'^(-?\d+\.\d+(E-?\d+)?$|"?-?Infinity|[\[{])'
# Captures everything before the next float literal outside a string, then the literal itself.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)([\d.eE+-]++)'
)
# Matches the opening quote of a string that starts like a number, an array or an object.
_AMBIGUOUS_STRING_PATTERN = r'"(?=[-\d\[{]|\\u00(?i:2d|3\d|5b|7b))'


def parse_documents(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse ``text`` as JSON, adding a column for each field of ``schema`` and a ``fault`` column.

    ``fault`` is null for valid documents. Otherwise it is ``not_json_object`` or ``wrong_type``, and the parsed fields
    are undefined. A document is reparsed only to diagnose a failure or to preserve a float in a string field.
    """
    time_fields = [field.name for field in schema if field.dataType == TIMESTAMP]
    raw_schema = struct(schema, **dict.fromkeys(time_fields, TEXT))
    item_schema = _with_end_marker(raw_schema)

    def build_result(envelope: Column) -> Column:
        error = when(~_is_one_object(envelope), _diagnose_parse_error(text, raw_schema))
        initial = _document(envelope)
        lossless = when(
            _has_reformatted_text(initial, raw_schema),
            _parse_preserving_floats(text, item_schema),
        ).otherwise(initial)
        return F.struct(lossless.alias("_document"), error.alias("_fault"))

    # Use a generator expression so the optimiser does not duplicate the parse into every filter on a parsed field.
    parsed = df.select(
        "*",
        inline(transform(array(_parse_in_envelope(text, item_schema)), build_result)),
    )

    document = col("_document")
    values = {
        name: parse_vote_time(document[name]) if name in time_fields else document[name]
        for name in schema.names
    }
    times_valid = _all(
        [document[name].isNull() | values[name].isNotNull() for name in time_fields]
    )
    error = coalesce("_fault", when(~times_valid, "wrong_type"))
    return parsed.select(
        *df.columns,
        *(value.alias(name) for name, value in values.items()),
        error.alias("fault"),
    )


def parse_objects(df: DataFrame, text: Column) -> DataFrame:
    """Keep rows where ``text`` is a single JSON object, and add its key-value pairs as strings in ``entries``.

    Duplicate keys are preserved.
    """
    objects = F.filter(
        array(_parse_in_envelope(text, MapType(TEXT, TEXT))), _is_one_object
    )
    parsed = df.select("*", explode(objects).alias("_envelope"))
    return parsed.select(
        *df.columns, map_entries(_document(col("_envelope"))).alias("entries")
    )


def _parse_in_envelope(text: Column, item_type: DataType) -> Column:
    """Parse ``text`` as the first element of an array whose second element is an end marker.

    ``from_json`` stops after the first value and would accept trailing content. Inside the envelope, the end marker is
    parsed as the second element only if ``text`` is a single complete value.
    """
    wrapped = concat(lit(f'{{"{_ITEMS}":['), text, lit(f',{{"{_END}":true}}]}}'))
    return from_json(
        wrapped,
        struct(**{_ITEMS: ArrayType(item_type), _ERROR: TEXT}),
        _STRICT_JSON_OPTIONS,
    )


def _with_end_marker(schema: StructType) -> StructType:
    return struct(schema, **{_END: BOOLEAN})


def _document(envelope: Column) -> Column:
    return get(envelope[_ITEMS], 0)


def _is_one_object(envelope: Column) -> Column:
    end_marker = get(envelope[_ITEMS], 1)[_END]
    return (
        envelope[_ERROR].isNull()
        & end_marker.isNotNull()
        & _document(envelope).isNotNull()
    )


def _has_reformatted_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (
                _has_reformatted_text(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(False),
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda item: _has_reformatted_text(item, data_type.elementType)
        )
    return value.rlike(_REFORMATTED_PATTERN) if data_type == TEXT else lit(False)


def _parse_preserving_floats(text: Column, schema: StructType) -> Column:
    """Parse floats as sentinel-prefixed strings so Spark does not reformat them, then strip the sentinels."""
    marked = from_json(
        regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL}$2"'), schema
    )
    return from_json(
        regexp_replace(
            to_json(marked), rf'\\"{_SENTINEL}([^\\]*)\\"|{_SENTINEL}', "$1"
        ),
        schema,
    )


def _diagnose_parse_error(text: Column, schema: StructType) -> Column:
    """Classify a parse failure by reparsing the non-string fields as strings, which accept any value.

    Strings that resemble numbers, arrays or objects are prefixed first, so each value's JSON type can be inferred from
    its text. Returns null if the invalid value was overridden by a later duplicate key.
    """

    def classify_error(envelope: Column) -> Column:
        types_match = _fields_match_schema(_document(envelope), schema)
        return when(~_is_one_object(envelope), "not_json_object").when(
            ~types_match, "wrong_type"
        )

    disambiguated = regexp_replace(text, _AMBIGUOUS_STRING_PATTERN, '"_')
    return transform(
        array(
            _parse_in_envelope(disambiguated, _with_end_marker(_typed_as_text(schema)))
        ),
        classify_error,
    )[0]


def _typed_as_text(schema: StructType) -> StructType:
    return struct(**{field.name: TEXT for field in schema if field.dataType != TEXT})


def _fields_match_schema(fields: Column, schema: StructType) -> Column:
    return _all(
        [
            _matches_type(fields[name], schema[name].dataType)
            for name in _typed_as_text(schema).names
        ]
    )


def _matches_type(value: Column, data_type: DataType) -> Column:
    """Check whether a JSON value, given as text, is missing, null or of ``data_type``."""
    if isinstance(data_type, StructType):
        matches = value.startswith("{")
        if string_schema := _typed_as_text(data_type):
            matches &= forall(
                array(from_json(value, string_schema)),
                lambda fields: _fields_match_schema(fields, data_type),
            )
    elif isinstance(data_type, ArrayType):
        items = from_json(value, ArrayType(TEXT))
        matches = value.startswith("[") & forall(
            items, lambda item: _matches_type(item, data_type.elementType)
        )
    else:
        matches = value.rlike(r"^-?\d+$") & value.try_cast(data_type).isNotNull()
    return value.isNull() | matches


def _all(conditions: list[Column]) -> Column:
    return reduce(and_, conditions, lit(True))
