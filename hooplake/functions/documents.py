"""Strict JSON parsing inside the JVM.

On its own, `from_json` is too permissive to detect malformed documents: it ignores content after
the first value, accepts a single object as an array, and allows single quotes. It also round-trips
floats through a double when reading them as strings, which changes their digits.
"""

import re
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Randomly generated so that input documents cannot predict or collide with it.
_SENTINEL = 1 << 62 | secrets.randbits(62)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
)
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|-?\d++(?![.eE]))*+)({_FLOAT_PATTERN})'
)
# Matches a float literal that may not round-trip through a double unchanged. Most documents have none.
_LOSSY_FLOAT_PATTERN = rf"[:,\[]\s*+(?=-?\d++[.eE])(?!-?(?!0\.000)\d{{1,7}}\.(?:0|\d{{0,7}}[1-9])[\s,\]}}]){_FLOAT_PATTERN}"


def is_object_array(text: Column | str) -> Column:
    """Check whether the entire text is a single JSON array containing only objects."""
    return _parse_objects_strict(text, "struct<id: string>").isNotNull()


def parse_object_array(text: Column | str, record_schema: str) -> Column:
    """Parse a JSON array into typed records, returning null if the text fails `is_object_array`.

    `record_schema` must have an `id` field. Fields match by name. Unknown fields are ignored, and
    missing or mistyped ones are null. Numbers in string fields keep their original digits. Only
    malformed or mistyped input is parsed more than once.
    """
    string_fields = "|".join(sorted(set(re.findall(r"(\w+): string", record_schema))))
    quoted_json = F.regexp_replace(
        text, rf'("(?:{string_fields})"\s*+:\s*+)({_FLOAT_PATTERN})', '$1"$2"'
    )
    lossless_json = F.coalesce(
        F.when(F.rlike(text, F.lit(_LOSSY_FLOAT_PATTERN)), quoted_json), text
    )
    lenient_records = F.when(
        is_object_array(text), F.from_json(lossless_json, f"array<{record_schema}>")
    )
    return F.coalesce(
        _parse_objects_strict(lossless_json, record_schema), lenient_records
    )


def parse_page_envelope(
    http_status: str = "http_status", body: Column | str = "body"
) -> Column:
    """Parse a page into `data` (its records as JSON strings) and `meta`, returning null for a failed page.

    A page is successful if its HTTP status is below 400 and its body is a complete JSON object
    whose `data` is an array.
    """
    envelope = _parse_document(
        body, "struct<data: array<string>, meta: string>", f'{{"meta":{_SENTINEL}}}'
    )
    valid_envelopes = F.filter(
        F.array(envelope), lambda parsed: parsed["data"].isNotNull()
    )
    return F.when(F.col(http_status) < 400, F.get(valid_envelopes, 0))


def extract_page_records(
    http_status: str = "http_status", body: str = "body"
) -> Column:
    """Return the `data` field of `parse_page_envelope`, preserving each number's original text.

    If parsing could alter any float, all floats pass through the parser as sentinel-prefixed strings.
    """
    escaped_body = F.regexp_replace(body, _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL}$2"')
    records = parse_page_envelope(http_status, escaped_body)["data"]
    unescaped = F.transform(
        records,
        lambda record: F.regexp_replace(
            record, f'"{_SENTINEL}([^"]*+)"|^{_SENTINEL}', "$1"
        ),
    )
    return F.when(F.col(body).rlike(_LOSSY_FLOAT_PATTERN), unescaped).otherwise(
        parse_page_envelope(http_status, body)["data"]
    )


def get_total_pages(envelope: Column) -> Column:
    """Return the envelope's `meta.total_pages`, or null if it is missing or not an integer."""
    return F.from_json(envelope["meta"], "total_pages bigint")["total_pages"]


def _parse_objects_strict(text: Column | str, record_schema: str) -> Column:
    records = _parse_document(
        text, f"array<{record_schema}>", f'[{{"id":{_SENTINEL}}}]'
    )
    return F.get(
        F.filter(
            F.array(records),
            lambda parsed: F.forall(parsed, lambda record: record.isNotNull()),
        ),
        0,
    )


def _parse_document(text: Column | str, schema: str, sentinel_json: str) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one matching JSON value.

    The text is parsed as the first of two array items. The second, `sentinel_json`, only ends up in
    that position if the text is not truncated and has no trailing content. A `string` in `schema`
    accepts any JSON value and returns it as text.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"items{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}")
    )
    wrapper = F.from_json(
        wrapped_json,
        f"items{_SENTINEL} array<{schema}>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed[f"items{_SENTINEL}"]
        is_complete = (F.size(items) == 2) & (
            F.get(items, 1) == F.from_json(F.lit(sentinel_json), schema)
        )
        return F.when(parsed["damage"].isNull() & is_complete, F.get(items, 0))

    # Bind the wrapper to a lambda variable so it is parsed once, however the optimizer moves the expression.
    return F.get(F.transform(F.array(wrapper), unwrap_if_valid), 0)
