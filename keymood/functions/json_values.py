"""SQL expression builders for casting JSON values stored as VARIANT. Invalid casts return null."""

from keymood.functions.sql_text import quote

_INTEGER_PATTERN = quote(r"\A(-?[0-9]+)\z")
_DECIMAL_PATTERN = quote(r"\A(-?[0-9]+)(?:\.[0-9]+)?\z")

# Spark types that parsed JSON can have. Each has a unique four-letter prefix.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def json_type(value: str) -> str:
    """Return the JSON type name: `string`, `number`, `boolean`, `null`, `array` or `object`."""
    map_entries = ", ".join(
        f"'{spark_type[:4]}', '{name}'" for spark_type, name in _JSON_TYPES.items()
    )
    return f"map({map_entries})[left(schema_of_variant({value}), 4)]"


def as_string(value: str) -> str:
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def as_integer(value: str, quoted_fraction: bool = True) -> str:
    """Cast a number or numeric string to BIGINT, truncating toward zero. Return null on overflow."""
    integer_part = f"regexp_extract(string({value}), {_DECIMAL_PATTERN if quoted_fraction else _INTEGER_PATTERN}, 1)"
    return f"IF({json_type(value)} = 'number', try_cast({value} AS BIGINT), try_cast({integer_part} AS BIGINT))"


def as_double(value: str) -> str:
    """Cast a number or decimal string to DOUBLE."""
    is_number = (
        f"{json_type(value)} = 'number' OR string({value}) RLIKE {_DECIMAL_PATTERN}"
    )
    return f"IF({is_number}, try_cast({value} AS DOUBLE), NULL)"


def as_flag(value: str) -> str:
    """Cast `true`/1 and `false`/0, quoted or unquoted, to BOOLEAN."""
    return f"map('true', true, '1', true, 'false', false, '0', false)[string({value})]"
