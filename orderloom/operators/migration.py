"""Migration of archived envelopes to the next schema version.

Adding an optional field needs no version bump. Removing a field or changing its type does, and
old records are then rewritten so that consumers only have to support one schema.
"""

import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    map_concat,
    map_filter,
    regexp_replace,
    replace,
    to_json,
    to_variant_object,
    transform_values,
    try_parse_json,
    when,
)

from orderloom.functions.messages import PAYLOADS, decode_records, schema_version
from orderloom.functions.rows import with_columns_no_pushdown
from orderloom.functions.strict_json import MONEY, TEXT, UUID
from orderloom.model import EVENT_TOPICS

_JSON_OBJECT_SCHEMA = "map<string,variant>"

# The JSON parser would round some numbers and replace lone surrogates. During the rewrite, both
# are escaped as plain text, prefixed with random markers to avoid collisions with the input.
_NUMBER_MARK, _ESCAPE_MARK = (secrets.token_hex(16) for _ in range(2))
_JSON_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-+.\deE]++)'
_SURROGATE_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\u(?=[dD][89a-fA-F])"


@dataclass(frozen=True)
class Migration:
    """Payload changes between `from_version` and the next schema version.

    By default, totals become JSON strings so that consumers do not parse them as floats. Changes
    that would make the new version unreadable to consumers raise `ValueError`.
    """

    from_version: int = 1
    removed_fields: tuple[str, ...] = ()
    text_fields: tuple[str, ...] = ("totalPrice",)

    def __post_init__(self) -> None:
        required_fields = {
            name: dtype
            for schema in PAYLOADS.values()
            for name, dtype in schema.members.items()
        }
        non_text_fields = {
            name
            for name, dtype in required_fields.items()
            if dtype not in (MONEY, TEXT, UUID)
        }
        if (
            incompatible_fields := required_fields.keys() & self.removed_fields
            | non_text_fields & {*self.text_fields}
        ):
            raise ValueError(
                f"consumers need these fields as they are: {sorted(incompatible_fields)}"
            )


def _escape_literals(text: Column | str) -> Column:
    quoted = regexp_replace(text, _JSON_NUMBER_PATTERN, f'$1"{_NUMBER_MARK}$2"')
    return regexp_replace(quoted, _SURROGATE_ESCAPE_PATTERN, f"$1<{_ESCAPE_MARK}")


def _unescape_literals(text: Column) -> Column:
    unquoted = regexp_replace(text, f'"{_NUMBER_MARK}([^"]*)"', "$1")
    return replace(unquoted, lit(f"<{_ESCAPE_MARK}"), lit("\\u"))


def _migrate_payload(payload: Column, migration: Migration) -> Column:
    def cast_text_field(name: Column, value: Column) -> Column:
        marker_pattern = f'"{_NUMBER_MARK}([^"]*)"|{_NUMBER_MARK}'
        text_value = regexp_replace(value.cast("string"), marker_pattern, "$1").cast(
            "variant"
        )
        return when(name.isin(*migration.text_fields), text_value).otherwise(value)

    fields = payload.cast(_JSON_OBJECT_SCHEMA)
    retained_fields = map_filter(
        fields, lambda name, _: ~name.isin(*migration.removed_fields)
    )
    return to_variant_object(transform_values(retained_fields, cast_text_field))


def migrate(records: DataFrame, migration: Migration) -> DataFrame:
    """Migrate event record values and add `schema_version` and `outcome` columns.

    Unknown fields and exact numeric literals are preserved. The value is left unchanged when the
    outcome is 'unreadable', 'other_version' or 'ambiguous' (the record has duplicate JSON keys or
    is nested too deeply to rewrite).
    """
    needs_migration = col("readable") & (schema_version() == migration.from_version)
    parsed = with_columns_no_pushdown(
        decode_records(records, *EVENT_TOPICS),
        fields=when(
            needs_migration,
            try_parse_json(_escape_literals("record_value")).cast(_JSON_OBJECT_SCHEMA),
        ),
    )
    fields = col("fields")
    new_version = lit(migration.from_version + 1)
    new_envelope = map_concat(
        map_filter(fields, lambda name, _: ~name.isin("payload", "schemaVersion")),
        create_map(lit("payload"), _migrate_payload(fields["payload"], migration)),
        create_map(lit("schemaVersion"), new_version.cast("variant")),
    )
    is_migrated = fields.isNotNull()
    outcome = (
        when(is_migrated, "migrated")
        .when(needs_migration, "ambiguous")
        .when(col("readable"), "other_version")
        .otherwise("unreadable")
    )
    value = when(is_migrated, _unescape_literals(to_json(new_envelope))).otherwise(
        col("record_value")
    )
    updated_columns = {
        "record_value": value,
        "schema_version": when(is_migrated, new_version).when(
            col("readable"), schema_version()
        ),
        "outcome": outcome,
    }
    return parsed.withColumns(updated_columns).select(
        *records.columns, "schema_version", "outcome"
    )
