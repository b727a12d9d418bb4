"""Strict parsing of CSV lines, typed CSV fields and JSON numbers.

Spark's ``from_csv`` and ``from_json`` are permissive and repair what they can. Ingestion instead needs to detect
malformed lines and accept a value only if it has exactly the expected format.
"""

# One CSV field. All quantifiers are possessive, so matching takes linear time and no stack on long fields.
_QUOTED_PART = '"((?:[^"]++|"")*+)"'
_FIELD = f'(?:{_QUOTED_PART}|(?!"))[^,]*+'

# The only accepted formats for each non-string type.
_TYPE_PATTERNS = {
    "INT": "[0-9]+",
    "DECIMAL(18,2)": "-?[0-9]+([.][0-9]{1,2})?",
    "BOOLEAN": "True|False",
}


def split_csv_fields(line: str) -> str:
    """Split a line into raw fields, keeping their quotes and stopping at the first field with an unclosed quote."""
    return rf"regexp_extract_all({line} || ',', r'\G({_FIELD}),', 1)"


def has_unclosed_quote(line: str, raw_fields: str) -> str:
    """Check whether ``split_csv_fields`` stopped before the end of the line."""
    return f"array_join({raw_fields}, ',') != {line}"


def unquote_fields(raw_fields: str) -> str:
    """Unquote and unescape the output of ``split_csv_fields``. Anything after a closing quote is kept as written."""
    unquoted = f"""replace(regexp_extract(_field, r'^{_QUOTED_PART}', 1), '""', '"')"""
    suffix = f"regexp_replace(_field, r'^{_QUOTED_PART}', '')"
    return f"""transform({raw_fields}, _field -> IF(startswith(_field, '"'), {unquoted} || {suffix}, _field))"""


def cast_field(text: str, sql_type: str) -> str:
    """Cast the text to ``sql_type``, returning null if it is empty, malformed, or overflows the type."""
    if sql_type == "STRING":
        return f"nullif({text}, '')"
    return rf"IF({text} RLIKE r'\A({_TYPE_PATTERNS[sql_type]})\z', try_cast({text} AS {sql_type}), NULL)"


def parse_json_document(text: str) -> str:
    """Parse the text as a VARIANT, returning null unless it is exactly one well-formed JSON value.

    The parser stops after the first value, so the text is also parsed inside brackets to detect trailing content.
    """
    values = f"try_cast(try_parse_json('[' || {text} || ']') AS ARRAY<VARIANT>)"
    return f"IF(size({values}) = 1, try_parse_json({text}), NULL)"


def extract_json_number(document: str, key: str, sql_type: str) -> str:
    """Extract the number at ``key`` as BIGINT or DOUBLE; null for strings, booleans, and non-integers as BIGINT."""
    accepted_types = "BIGINT" if sql_type == "BIGINT" else "BIGINT|DECIMAL|DOUBLE"
    actual_type = f"schema_of_variant(try_variant_get({document}, '$.{key}'))"
    return f"IF({actual_type} RLIKE '^({accepted_types})', try_variant_get({document}, '$.{key}', '{sql_type}'), NULL)"
