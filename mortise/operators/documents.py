"""Validate JSON documents against their schema in a single pass, without a shuffle."""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    map_from_entries,
    size,
    to_json,
    to_variant_object,
    when,
)

from mortise.functions.columns import sql_string, with_costly_column
from mortise.functions.json_values import (
    JsonValue,
    parse_with_checksum,
    build_typed_struct,
    extract_verified_object,
)
from mortise.schemas.documents import Field, FieldType

MALFORMED = "malformed"

_DOT_OR_ESCAPE, _ESCAPED = r"[.\\]", r"\\$0"


class _ValidationRule(NamedTuple):
    path: str
    name: str
    broken: str


def _with_parsed_json(df: DataFrame, payload_col: str, sql_type: str) -> DataFrame:
    """Add ``_json``: the payload's top-level members as variants, or null if it is malformed."""
    parsed_df = df.withColumn("_json", F.expr(parse_with_checksum(payload_col)))
    return with_costly_column(
        parsed_df, "_json", extract_verified_object("_json", payload_col, sql_type)
    )


def _top_level_value(name: str) -> JsonValue:
    return JsonValue(f"_json.`{name}`")


def _as_number_field(field: Field) -> Field:
    if field.kind is FieldType.ARRAY:
        return replace(field, item=_as_number_field(field.item))
    return replace(field, kind=FieldType.NUMBER)


def _iter_field_rules(
    field: Field, path: str, value: str, raw: JsonValue | None
) -> Iterator[_ValidationRule]:
    """Yield the validation rules for a field and its nested fields.

    ``value`` is SQL for the typed value, which is null when the field is missing, null or of the
    wrong type. ``raw`` distinguishes these cases. It is None for already typed data, where a null
    is treated as a missing field.
    """
    is_present = raw.is_present if raw else "false"
    # Bounds apply to every number, even one of the wrong numeric type.
    numeric_value = raw.typed(_as_number_field(field)) if raw else value

    if not field.optional:
        yield _ValidationRule(path, "required", f"{value} IS NULL AND NOT {is_present}")
    if field.one_of:
        allowed = ", ".join(map(sql_string, field.one_of))
        yield _ValidationRule(
            path, "enum", f"coalesce({value} NOT IN ({allowed}), {is_present})"
        )
    elif raw:
        is_allowed_null = raw.is_null if field.nullable else "false"
        yield _ValidationRule(
            path, "type", f"{value} IS NULL AND {is_present} AND NOT {is_allowed_null}"
        )
    if field.pattern:
        # With (?d) only a line feed ends a line, as in most other regular expression engines.
        yield _ValidationRule(
            path, "pattern", f"{value} NOT RLIKE {sql_string('(?d)' + field.pattern)}"
        )
    if field.min_length is not None:
        yield _ValidationRule(
            path, "min_length", f"char_length({value}) < {field.min_length}"
        )
    if field.minimum is not None:
        yield _ValidationRule(
            path, "minimum", f"coalesce({value}, {numeric_value}) < {field.minimum}"
        )
    if field.item:
        required = [
            f"item.{member.name}" for member in field.item.fields if not member.optional
        ]
        is_invalid_item = " OR ".join(f"{expr} IS NULL" for expr in ["item", *required])
        yield _ValidationRule(
            path, "items", f"exists({value}, item -> {is_invalid_item})"
        )
    if field.size is not None:
        yield _ValidationRule(path, "size", f"array_size({value}) <> {field.size}")
    if field.lon_lat:
        lon = f"get({numeric_value}, 0)"
        lat = f"get({numeric_value}, 1)"
        out_of_range = (
            f"(abs({lon}) > 180 OR abs({lat}) > 90) AND {lon} + {lat} IS NOT NULL"
        )
        yield _ValidationRule(
            path, "range", f"array_size({value}) = 2 AND {out_of_range}"
        )
    for member in field.fields:
        name = member.name
        for rule in _iter_field_rules(
            member, f"{path}.{name}", f"{value}.`{name}`", raw and raw.member(name)
        ):
            yield rule._replace(broken=f"{value} IS NOT NULL AND {rule.broken}")


def _build_violations_sql(fields: tuple[Field, ...], parsed: bool) -> str:
    """Return SQL for an array of a row's violations, each formatted as ``path: rule``."""
    rules = (
        rule
        for field in fields
        if field.checked
        for rule in (
            _iter_field_rules(
                field, field.name, f"doc.`{field.name}`", _top_level_value(field.name)
            )
            if parsed
            else _iter_field_rules(field, field.name, f"`{field.name}`", None)
        )
    )
    violation_exprs = (
        f"IF({rule.broken}, '{rule.path}: {rule.name}', '')" for rule in rules
    )
    return f"array_remove(array({', '.join(violation_exprs)}), '')"


def parse_documents(
    df: DataFrame, fields: tuple[Field, ...], payload_col: str = "payload"
) -> DataFrame:
    """Parse and validate the JSON in ``payload_col`` of a batch or streaming DataFrame.

    Three columns are added:

    - ``doc``: a typed struct of the declared fields. Missing or wrongly typed fields are null.
    - ``sent``: a presence flag for each declared field.
    - ``violations``: a ``path: rule`` string for every violated rule. A payload that is null, is
      not a single JSON object or has duplicate keys produces only ``$: malformed``.
    """
    fields_ddl = ", ".join(f"`{field.name}`: variant" for field in fields)
    parsed_df = _with_parsed_json(df, payload_col, f"struct<{fields_ddl}>")
    parsed_df = with_costly_column(
        parsed_df, "doc", build_typed_struct(fields, _top_level_value)
    )
    violations = f"IF(_json IS NULL, array('$: {MALFORMED}'), {_build_violations_sql(fields, parsed=True)})"
    presence_flags = (
        f"'{field.name}', {_top_level_value(field.name).is_present}" for field in fields
    )
    return with_costly_column(parsed_df, "violations", violations).select(
        *df.columns,
        "doc",
        F.expr(f"named_struct({', '.join(presence_flags)}) AS sent"),
        "violations",
    )


def is_valid() -> Column:
    """Return a predicate that matches parsed documents with no violations."""
    return F.expr("size(violations) = 0")


def is_malformed() -> Column:
    """Return a predicate that matches payloads that could not be parsed as a document."""
    return F.expr(f"array_contains(violations, '$: {MALFORMED}')")


def parse_valid_documents(
    df: DataFrame, fields: tuple[Field, ...], payload_col: str = "payload"
) -> DataFrame:
    """Return the rows with a valid document, adding its fields as columns."""
    return (
        parse_documents(df, fields, payload_col)
        .filter(is_valid())
        .select(*df.columns, "doc.*")
    )


def check_typed_documents(df: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Add ``violations`` to documents whose fields are already typed columns."""
    return df.withColumn(
        "violations", F.expr(_build_violations_sql(fields, parsed=False))
    )


def list_violations(validated_df: DataFrame, key: str) -> DataFrame:
    """Explode ``violations`` into one ``(key, path, rule)`` row per violation."""
    return validated_df.select(
        key, explode("violations").alias("violation")
    ).selectExpr(
        key,
        "split_part(violation, ': ', 1) AS path",
        "split_part(violation, ': ', 2) AS rule",
    )


def with_unknown_fields(
    df: DataFrame, name: str, fields: tuple[Field, ...], payload_col: str = "payload"
) -> DataFrame:
    """Add column ``name``: a JSON object of a well-formed document's undeclared fields, or null.

    Nested fields are keyed by their dotted path; literal dots in field names are escaped.
    """

    def iter_unknown_exprs(known_fields: tuple[Field, ...], path: str) -> Iterator[str]:
        members = JsonValue("_json", f"${path}").get("map<string,variant>")
        known_names = ", ".join(sql_string(field.name) for field in known_fields)
        unknown = f"map_entries(map_filter({members}, (key, _) -> key NOT IN ({known_names})))"
        prefix = sql_string(f"{path}."[1:])
        escaped = f"regexp_replace(entry.key, {sql_string(_DOT_OR_ESCAPE)}, {sql_string(_ESCAPED)})"
        entries = f"transform({unknown}, entry -> struct({prefix} || {escaped} AS key, entry.value))"
        yield f"coalesce({entries}, array())"
        for field in known_fields:
            if field.fields:
                yield from iter_unknown_exprs(field.fields, f"{path}.{field.name}")

    parsed_df = with_costly_column(df, "_json", f"try_parse_json({payload_col})")
    entries_df = with_costly_column(
        parsed_df, name, f"concat({', '.join(iter_unknown_exprs(fields, ''))})"
    )
    unknown_json = to_json(to_variant_object(map_from_entries(name)))
    return entries_df.withColumn(name, when(size(name) > 0, unknown_json)).drop("_json")


def field_types(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Explode each document into one row per top-level ``field``, with its ``json_type``."""
    other_cols = [name for name in df.columns if name != payload_col]
    return (
        _with_parsed_json(df, payload_col, "map<string,variant>")
        .select(*other_cols, explode("_json").alias("field", "_value"))
        .select(
            *other_cols,
            "field",
            F.expr(JsonValue("_value").json_type).alias("json_type"),
        )
    )
