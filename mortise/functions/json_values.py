"""Strict JSON parsing using Spark's variant type.

``from_json`` cannot distinguish a missing field from a null one and coerces ``5`` to ``"5"``. A
variant preserves both distinctions. These functions return Spark SQL strings, so a validator with
hundreds of terms is sent to the JVM as one expression instead of one call per term.
"""

from collections.abc import Callable
from dataclasses import dataclass

from mortise.functions.columns import sql_string
from mortise.schemas.documents import Field, FieldType

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"

# Field types serialised as JSON strings, mapped to their required pattern and target SQL type.
_STRING_FORMATS = {
    FieldType.OBJECT_ID: ("[0-9a-f]{24}", "string"),
    FieldType.INSTANT: (rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d\d\d)?Z", "timestamp"),
    FieldType.WALL_TIME: (f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz"),
    FieldType.DAY: (_DATE_PATTERN, "date"),
}

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LARGE_DECIMAL_PATTERN = r"(?<![\d.])(\d{19,}+\.\d++)(?![eE])"
_LARGE_INTEGER_PATTERN = r"(?<![\d.])(\d{38})\d++(?![.eE])"


def _replace_outside_strings(text: str, number_pattern: str, suffix: str) -> str:
    """Replace each match outside JSON strings with its single capture group plus ``suffix``."""
    pattern = (
        rf'\G((?:{_JSON_STRING_PATTERN}|(?!{number_pattern})[^"])*+){number_pattern}'
    )
    return f"regexp_replace({text}, {sql_string(pattern)}, '$1$3{suffix}')"


def _normalize_large_numbers(text: str) -> str:
    """Rewrite numbers beyond 64 bits so that integers, and only integers, parse as decimals.

    Otherwise a variant would store such a number identically with and without ``.0``.
    """
    with_exponents = _replace_outside_strings(text, _LARGE_DECIMAL_PATTERN, "e0")
    normalized = _replace_outside_strings(with_exponents, _LARGE_INTEGER_PATTERN, "")
    return f"IF({text} RLIKE '[0-9]{{19}}(?:[.]|[0-9]{{20}})', {normalized}, {text})"


def parse_with_checksum(text: str) -> str:
    """Parse JSON text as the first element of an array that ends with the text's checksum.

    The parser stops after one value and ignores trailing content. The checksum is the second
    element only if nothing but whitespace follows the value, which
    :func:`extract_verified_object` checks.
    """
    body = _normalize_large_numbers(text)
    return f"try_parse_json(concat('[', {body}, ',', CAST(xxhash64({text}) AS string), ']'))"


def extract_verified_object(parsed: str, text: str, sql_type: str) -> str:
    """Extract a struct or map of variants from the output of :func:`parse_with_checksum`.

    The result is null unless ``text`` is exactly one JSON object with no duplicate keys at any
    nesting level.
    """
    checksum_matches = f"try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64({text})"
    return (
        f"IF({checksum_matches}, try_variant_get({parsed}, '$[0]', '{sql_type}'), NULL)"
    )


@dataclass(frozen=True)
class JsonValue:
    """The value at ``path`` inside the variant expression ``root``."""

    root: str
    path: str = "$"

    def member(self, name: str) -> "JsonValue":
        """Return the named member of this JSON object."""
        return JsonValue(self.root, f"{self.path}.{name}")

    def get(self, sql_type: str = "variant") -> str:
        """Extract the value as ``sql_type`` using Spark's lenient casts."""
        if (self.path, sql_type) == ("$", "variant"):
            return self.root
        return f"try_variant_get({self.root}, '{self.path}', '{sql_type}')"

    @property
    def is_present(self) -> str:
        """True unless the field is missing; a JSON null counts as present."""
        return f"({self.get()} IS NOT NULL)"

    @property
    def is_null(self) -> str:
        """True for a JSON null only."""
        return f"is_variant_null({self.get()})"

    @property
    def json_type(self) -> str:
        """The JSON type name: null, boolean, string, array, object, integer or double."""
        variant_type = self._stored_as
        return (
            f"CASE WHEN {variant_type} = 'STRING' THEN 'string' "
            f"WHEN {variant_type} = 'VOID' THEN 'null' "
            f"WHEN {variant_type} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN {variant_type} LIKE 'ARRAY%' THEN 'array' "
            f"WHEN {variant_type} LIKE 'OBJECT%' THEN 'object' "
            f"WHEN {self._is_double} THEN 'double' ELSE 'integer' END"
        )

    def typed(self, field: Field) -> str:
        """Extract the value as the field's type, or null on a type mismatch."""
        is_string = f"{self._stored_as} = 'STRING'"
        is_long = f"{self._stored_as} = 'BIGINT'"
        match field.kind:
            case FieldType.STRING:
                is_valid, value = is_string, self.get("string")
            case FieldType.INT:
                is_valid, value = is_long, self.get("int")
            case FieldType.LONG:
                is_valid, value = is_long, self.get("bigint")
            case FieldType.DOUBLE:
                is_valid = self._is_double
                value = self.get("double")
            case FieldType.LONG_OR_DOUBLE:
                is_valid = f"{is_long} OR {self._is_double}"
                value = self.get("double")
            case FieldType.NUMBER:
                is_valid = f"{is_long} OR {self._stored_as} LIKE 'D%'"
                value = self.get("double")
            case FieldType.OBJECT:
                is_valid = f"{self.get('struct<>')} IS NOT NULL"
                value = build_typed_struct(field.fields, self.member)
            case FieldType.ARRAY:
                item = JsonValue(field.item.name).typed(field.item)
                return f"transform({self.get('array<variant>')}, {field.item.name} -> {item})"
            case _:
                pattern, sql_type = _STRING_FORMATS[field.kind]
                anchored_pattern = sql_string(rf"\A{pattern}\z")
                is_valid = (
                    f"{is_string} AND {self.get('string')} RLIKE {anchored_pattern}"
                )
                value = f"try_cast({self.get('string')} AS {sql_type})"
        return f"IF({is_valid}, {value}, NULL)"

    @property
    def _stored_as(self) -> str:
        return f"schema_of_variant({self.get()})"

    @property
    def _is_double(self) -> str:
        # A decimal with scale 0 and 19 or more digits is an integer that overflowed 64 bits.
        double_pattern = sql_string(r"^(?:DOUBLE|DECIMAL(?!\((?:19|[23]\d),0\)))")
        return f"{self._stored_as} RLIKE {double_pattern}"


def build_typed_struct(
    fields: tuple[Field, ...], get_member: Callable[[str], JsonValue]
) -> str:
    """Build a typed struct from ``fields``, looking up each by name with ``get_member``."""
    members = (
        f"'{field.name}', {get_member(field.name).typed(field)}" for field in fields
    )
    return f"named_struct({', '.join(members)})"
