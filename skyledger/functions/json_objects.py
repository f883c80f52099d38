"""Strict parsing of JSON objects from untrusted producers.

``from_json`` alone is too permissive. It accepts text after the closing brace and a quoted ``"NaN"``, returns
partial results for malformed documents, and keeps an earlier value when a duplicate key has the wrong type.

The fast path is still a single ``from_json``, which nulls out type mismatches. If it reports a corrupt record, a strict
parser checks for syntax errors, duplicate keys and non-finite numbers. Only then is the document parsed again, with
every value read as a string so that no type can mismatch. That would make ``81`` and ``"81"`` indistinguishable, so
string values are tagged first. The expressions are generated as SQL, which is much faster to build than a Column tree
of this size.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, try_validate_utf8
from pyspark.sql.types import DataType, MapType, NumericType, StringType, StructType

from skyledger.schemas import STRING, extend_schema, build_schema

# Skip keys and other tokens to match the next string value, and prefix it with a tag that no other value starts with.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_BODY_PATTERN}\s*+:)*+")({_STRING_BODY_PATTERN})'
)
_STRING_TAG = "~"

# Key of the object that wraps each document. It is random, so a document cannot forge the end of the wrapper.
_WRAPPER_KEY = f"k{secrets.token_hex(8)}"


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(value)


def parse_object(json_col: str, schema: StructType) -> Column:
    """Parse ``json_col`` using a schema of numbers, strings and structs. Never fails on invalid input.

    The result is null unless the text is exactly one JSON object, and a struct field is null unless it is an
    object. A numeric leaf is null unless it is an unquoted number of its type: integers widen to double, unquoted
    ``NaN`` and ``Infinity`` are doubles, and ``81.0`` is not an integer. A string leaf coerces numbers and booleans
    to strings, and is null for an array or object. Duplicate keys resolve to the last value.
    """
    # An array or object in a string field is returned as raw JSON, which only tagging can distinguish from a string.
    fallback_checks = [
        "sound IS NULL",
        *(
            f"left({leaf}, 1) IN ('[', '{{')"
            for leaf in _string_leaf_paths("sound", schema)
        ),
    ]
    validated = _nullable_struct_sql(
        " OR ".join(fallback_checks), {name: f"sound.`{name}`" for name in schema.names}
    )
    fast_path = _let_sql(
        "sound", _strict_parse_sql(json_col, schema, is_first_reading=True), validated
    )
    return expr(
        f"coalesce({fast_path}, {_cast_tagged_sql(_tag_strings_sql(json_col), schema)})"
    )


def tag_strings(json_col: str) -> Column:
    """Tag JSON string values so ``extract_number`` and ``extract_string`` can recover types after parsing as text."""
    return expr(_tag_strings_sql(json_col))


def parse_object_as_map(json_col: str) -> Column:
    """Return a map of each key to its last value as a string, or null unless the text is exactly one JSON object."""
    keys = "map_keys(members)"
    is_last = f"NOT array_contains(slice({keys}, i + 2, size(members)), member.key)"
    last_per_key = (
        f"map_from_entries(filter(map_entries(members), (member, i) -> {is_last}))"
    )
    deduplicated = f"if(array_distinct({keys}) = {keys}, members, {last_per_key})"
    return expr(
        _let_sql(
            "members",
            _strict_parse_sql(json_col, MapType(STRING, STRING)),
            deduplicated,
        )
    )


def extract_number(value: str, dtype: NumericType) -> Column:
    """Return a value from a tagged document if it was a JSON number of type ``dtype``, otherwise null."""
    return expr(_cast_tagged_sql(value, dtype))


def extract_string(value: str) -> Column:
    """Return a value from a tagged document if it was a JSON string, otherwise null."""
    return expr(_untag_string_sql(value))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so downstream filters reuse it instead of repeating the parse."""
    return explode(array(value))


def _strict_parse_sql(
    json_expr: str, dtype: DataType, is_first_reading: bool = False
) -> str:
    """Build SQL that parses exactly one JSON value matching ``dtype`` and returns null otherwise.

    With ``is_first_reading``, type mismatches are accepted as null fields, but non-finite numbers are rejected.
    Structs are returned with one extra field, which is null.
    """
    # The parser stops at the first balanced closing bracket. Wrapping the text forces it to continue to an end
    # marker, which is the array's second element only if the text was a single value with no extra closing brackets.
    wrapped = f"""concat('{{"{_WRAPPER_KEY}":[', {json_expr}, ',{{"{_WRAPPER_KEY}":"end"}}]}}')"""
    element_type = (
        extend_schema(dtype, **{_WRAPPER_KEY: STRING})
        if isinstance(dtype, StructType)
        else dtype
    )
    options = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{not is_first_reading}',
                      'columnNameOfCorruptRecord', 'fault')"""
    parsed = f"from_json({wrapped}, '{_WRAPPER_KEY} array<{_to_ddl(element_type)}>, fault string', {options})"
    items = f"frame.{_WRAPPER_KEY}"
    is_well_formed = (
        "frame.fault IS NULL"
        + " OR try_parse_json(frame.fault) IS NOT NULL" * is_first_reading
    )
    is_valid = f"size({items}) = 2 AND get({items}, 1)['{_WRAPPER_KEY}'] = 'end' AND ({is_well_formed})"
    return _let_sql("frame", parsed, f"if({is_valid}, {items}[0], NULL)")


def _cast_tagged_sql(value: str, dtype: DataType) -> str:
    """Build SQL that casts the text of a tagged value to ``dtype``."""
    if isinstance(dtype, NumericType):
        # An unquoted NaN or Infinity is returned in quotes when parsed as a string.
        return f"""try_cast(btrim({value}, '"') AS {_to_ddl(dtype)})"""
    if not isinstance(dtype, StructType):
        return f"if(left({value}, 1) IN ('[', '{{'), NULL, coalesce({_untag_string_sql(value)}, {value}))"
    string_struct = _strict_parse_sql(
        value, build_schema(**dict.fromkeys(dtype.names, STRING))
    )
    fields = {
        field.name: _cast_tagged_sql(f"texts.`{field.name}`", field.dataType)
        for field in dtype
    }
    return _let_sql(
        "texts", string_struct, _nullable_struct_sql("texts IS NULL", fields)
    )


def _string_leaf_paths(path: str, dtype: DataType) -> list[str]:
    if isinstance(dtype, StructType):
        return [
            leaf
            for field in dtype
            for leaf in _string_leaf_paths(f"{path}.`{field.name}`", field.dataType)
        ]
    return [path] if isinstance(dtype, StringType) else []


def _tag_strings_sql(json_expr: str) -> str:
    return f"regexp_replace({json_expr}, r'{_NEXT_STRING_VALUE_PATTERN}', '$1{_STRING_TAG}$2')"


def _untag_string_sql(value: str) -> str:
    return f"if(startswith({value}, '{_STRING_TAG}'), substr({value}, 2), NULL)"


def _nullable_struct_sql(null_condition: str, fields: dict[str, str]) -> str:
    struct_args = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"if({null_condition}, NULL, named_struct({struct_args}))"


def _to_ddl(dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        return (
            "struct<"
            + ", ".join(f"`{field.name}`: {_to_ddl(field.dataType)}" for field in dtype)
            + ">"
        )
    return dtype.simpleString()


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
