"""Parse JSON whose fields do not always match the expected schema.

Schemas declare every scalar as a string and every list as an array of strings. Numbers and
booleans are then read as text, and an array element of the wrong type does not affect the others.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    to_json,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def parse_document(payload: Column | str, fields: str) -> Column:
    """Parse ``fields`` from a payload; null unless the payload is exactly one valid JSON object."""
    # Spark stops parsing after the first JSON value, so wrap the payload in an array followed by a
    # sentinel it cannot predict (the "seal" field). If the sentinel parses as the second element,
    # the payload is not truncated and has no trailing content.
    sentinel = xxhash64(payload)
    escaped = _escape_object_like_strings(
        col(payload) if isinstance(payload, str) else payload
    )
    json_array = concat(lit("["), escaped, lit(',{"seal":'), sentinel, lit("}]"))
    parsed = from_json(
        json_array, f"array<struct<{fields}, seal bigint>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(array(parsed), lambda pair: get(pair, 1)["seal"] == sentinel)
    return get(get(validated, 0), 0)


def _escape_object_like_strings(payload: Column) -> Column:
    """Prepend a space to each string array element in ``payload`` that starts with ``{``.

    Array elements are read as text, so these would otherwise be indistinguishable from objects.
    """
    may_need_escaping = payload.contains('"{') | payload.contains("\\u007")
    escaped = regexp_replace(payload, r'([\[,]\s*")(?=\{|\\u007[bB])', "$1 ")
    return when(may_need_escaping, escaped).otherwise(payload)


def parse_objects(elements: Column, fields: str) -> Column:
    """Parse ``fields`` from each JSON string in an array; non-object elements become null."""
    return transform(
        elements,
        lambda text: when(
            text.startswith("{"), from_json(text, fields, _STRICT_JSON_OPTIONS)
        ),
    )


def wrap_single_object(document: Column | str, outer: str, inner: str) -> Column:
    """Wrap the JSON text of ``outer.inner`` in an array if it is an object, else return null.

    The feed may serialize a single-element list as the bare element.
    """
    parsed_object = from_json(document, f"{outer} struct<{inner} map<string,string>>")[
        outer
    ][inner]
    return when(
        parsed_object.isNotNull(),
        array(get_json_object(document, f"$.{outer}.{inner}")),
    )


def is_truthy(value: Column) -> Column:
    """Check whether a variant is anything other than null, false, zero or empty."""
    return ~to_json(value).isin(*_EMPTY_VALUES)
