"""Strict, typed JSON parsing using only built-in Spark functions.

`from_json` alone is too permissive for money and identifiers: it coerces numbers to strings,
accepts "1,000" as an amount, and ignores trailing content. Here a document's schema is declared
once, as a `Shape`, and drives two parsers that produce the same results:

* Fast path: nearly all documents use one of two canonical (`usual`) layouts, the field order of
  the producer or that of a JSONB column. A single regex validates the document, and only the
  fields that a query uses are then extracted, inside generated code.
* Fallback: any other document is parsed with `from_json` and has every field validated. This is
  about five times as expensive and runs only for those rows.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cache, reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    forall,
    from_json,
    isnotnull,
    lit,
    map_keys,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from orderloom.functions.money import EVENT_MONEY, MONEY_LIMIT
from orderloom.functions.rows import bind, with_columns_no_pushdown, alias_columns

# Java uses a lookup table for enumerated characters, which is faster than testing each range.
UUID_PATTERN = "-".join(
    f"[0123456789abcdef]{{{digits}}}" for digits in (8, 4, 4, 4, 12)
)
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_AMOUNT = r"-?(?:0|[1-9]\d{0,14})(?:\.\d{1,6})?"
_TIME_OF_DAY = r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
_DAY_OF_ANY_YEAR = (
    r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31)"
)
_QUOTED_VALUE = r'"([^"]*)'
_NUMERIC_VALUE = r'"?([-\d.]+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# JSON itself limits neither depth nor length, and unknown fields may contain arbitrary values.
NO_LIMITS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
# Depth limit for nested values that `from_json` returns as strings. It is not configurable.
_MAX_COPIED_DEPTH = 1000

# Random names prevent injection: an input cannot close the wrapper and open a matching one.
_WRAPPER_NAMES = [secrets.token_hex(16) for _ in range(2)]


def parse_strict(
    text: Column, schema: str, limits: Mapping[str, str] = NO_LIMITS
) -> Column:
    """Parse `text`, returning null unless it is exactly one standard JSON value matching `schema`.

    The text is parsed inside a wrapper object, which has exactly its two expected keys only if the
    text is neither truncated nor followed by extra content. Variants are built recursively, so use
    the parser's default `limits` if a variant field could receive deeply nested input.
    """
    data_key, end_key = _WRAPPER_NAMES
    wrapped = concat(
        lit(f'{{"wrapper":{{"{data_key}":['), text, lit(f'],"{end_key}":[]}}}}')
    )
    wrapper_schema = f"wrapper map<string,array<{schema}>>, damaged string"

    def unwrap(parsed: Column) -> Column:
        wrapper = parsed["wrapper"]
        is_valid = parsed["damaged"].isNull() & (
            map_keys(wrapper) == lit(_WRAPPER_NAMES)
        )
        return when(is_valid & (size(wrapper[data_key]) == 1), wrapper[data_key][0])

    return bind(
        from_json(wrapped, wrapper_schema, {**_STRICT_JSON_OPTIONS, **limits}), unwrap
    )


def as_integer(value: Column, data_type: str = "int") -> Column:
    """Cast a variant to `data_type`, returning null unless it is a JSON integer in range."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def _as_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_uuid(text: Column) -> Column:
    # Avoid `lower`, which makes every new executor spend seconds building Unicode case tables.
    return when(
        text.rlike(rf"(?i)\A{UUID_PATTERN}\z"), translate(text, "ABCDEF", "abcdef")
    )


def _as_timestamp(text: Column) -> Column:
    well_formed = text.rlike(rf"\A\d{{4}}-\d\d-\d\d{_TIME_OF_DAY}(?:Z|[+-]\d\d:\d\d)\z")
    return when(well_formed, text.try_cast("timestamp_ltz"))


def _as_money(text: Column) -> Column:
    # Check the magnitude as a double first: expanding an extreme exponent would stall the task.
    magnitude = F.abs(text.try_cast("double"))
    in_range = F.abs(text.try_cast("decimal(38,22)")) < MONEY_LIMIT
    return (
        when(~text.rlike(rf"\A{_NUMBER}\z") | (magnitude > MONEY_LIMIT), None)
        .when(magnitude < 1e-7, lit(0).cast(EVENT_MONEY))
        .when(in_range, text.try_cast(EVENT_MONEY))
    )


class Leaf(NamedTuple):
    """A scalar field of a document. Inside an array, it has one value per element."""

    path: tuple[str, ...]
    kind: Scalar
    repeated: bool

    @property
    def column(self) -> str:
        snake_name = re.sub(r"(?<!^)(?=[A-Z])", "_", self.path[-1]).lower()
        return f"{snake_name}_list" if self.repeated else snake_name


@dataclass(frozen=True)
class Scalar:
    """A scalar JSON type and the rules each parser uses to convert it to `data_type`.

    The fast path validates it with the `usual` regex and extracts it with `capture`. The fallback
    parses it as `parsed_type`, then calls `checked` to get the typed value, or null if invalid.
    """

    data_type: str
    usual: str
    capture: str
    parsed_type: str
    checked: Callable[[Column], Column]
    required: bool = True

    def leaves(
        self, path: tuple[str, ...] = (), repeated: bool = False
    ) -> Iterator[Leaf]:
        yield Leaf(path, self, repeated)


UUID = Scalar("string", f'"{UUID_PATTERN}"', _QUOTED_VALUE, "string", as_uuid)
TEXT = Scalar("string", r'"[^"\\\x00-\x1f]*+"', _QUOTED_VALUE, "variant", _as_text)
INT = Scalar("int", r"-?(?:0|[1-9]\d{0,8})", _NUMERIC_VALUE, "variant", as_integer)
OPTIONAL_INT = replace(INT, required=False)
MONEY = Scalar(
    EVENT_MONEY, f'(?:{_AMOUNT}|"{_AMOUNT}")', _NUMERIC_VALUE, "string", _as_money
)
TIMESTAMP = Scalar(
    "timestamp_ltz",
    rf'"\d{{4}}-{_DAY_OF_ANY_YEAR}{_TIME_OF_DAY}Z"',
    _QUOTED_VALUE,
    "string",
    _as_timestamp,
)


class Object:
    """The schema of a JSON object, with members declared in the order producers write them."""

    required = True
    parsed_type = "string"

    def __init__(self, **members: Shape) -> None:
        self.members = members
        fields = ",".join(
            f"{name}:{shape.parsed_type}" for name, shape in members.items()
        )
        self.struct_type = f"struct<{fields}>"
        jsonb_order = sorted(members, key=lambda name: (len(name), name))
        layouts = dict.fromkeys(
            self._layout(order) for order in (jsonb_order, [*members])
        )
        self.usual = rf"\{{(?:{'|'.join(layouts)})\}}"

    def _layout(self, field_order: list[str]) -> str:
        pattern = ""
        for name in field_order:
            shape = self.members[name]
            member = (", ?" if pattern else "") + f'"{name}": ?{shape.usual}'
            pattern += member if shape.required or not pattern else f"(?:{member})?"
        return pattern

    def checked(self, text: Column) -> Column:
        return bind(parse_strict(text, self.struct_type), self.checked_members)

    def checked_members(self, parsed: Column) -> Column:
        """Convert a parsed object to a typed struct, returning null if any member is invalid."""

        def null_if_invalid(typed: Column) -> Column:
            checks = [
                (
                    typed[name].isNotNull()
                    if shape.required
                    else typed[name].isNotNull() | parsed[name].cast("string").isNull()
                )
                for name, shape in self.members.items()
            ]
            return when(reduce(and_, checks), typed)

        members = {
            name: shape.checked(parsed[name]) for name, shape in self.members.items()
        }
        return bind(struct(*alias_columns(**members)), null_if_invalid)

    def leaves(
        self, path: tuple[str, ...] = (), repeated: bool = False
    ) -> Iterator[Leaf]:
        for name, shape in self.members.items():
            yield from shape.leaves((*path, name), repeated)


class ListOf:
    """The schema of a possibly empty JSON array whose elements all have the same shape."""

    required = True
    parsed_type = "string"

    def __init__(self, element: Object) -> None:
        self.element = element
        self.usual = rf"\[(?:{element.usual}(?:, ?(?=\{{)|(?=\])))*+\]"

    def checked(self, text: Column) -> Column:
        parsed = parse_strict(text, f"array<{self.element.struct_type}>")
        elements = transform(parsed, self.element.checked_members)
        return bind(elements, lambda typed: when(forall(typed, isnotnull), typed))

    def leaves(
        self, path: tuple[str, ...] = (), repeated: bool = False
    ) -> Iterator[Leaf]:
        return self.element.leaves(path, repeated=True)


Shape = Scalar | Object | ListOf


@cache
def _extract_field(text: str, leaf: Leaf) -> Column:
    """Extract a field by regex from JSON already known to match a canonical layout."""
    pattern = f'"{leaf.path[-1]}": ?{leaf.kind.capture}'
    if leaf.repeated:
        values = regexp_extract_all(text, lit(pattern), 1)
        return values.try_cast(f"array<{leaf.kind.data_type}>")
    return regexp_extract(text, pattern, 1).try_cast(leaf.kind.data_type)


def _member_name_pattern(names: Iterable[str]) -> str:
    """Build a regex matching any of these keys up to its value, allowing Unicode escapes."""
    patterns = (
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name)
        for name in sorted(names)
    )
    return rf'"(?:{"|".join(patterns)})"\s*+:\s*+'


@cache
def _parse_and_validate(text: str, shape: Shape) -> Column:
    """Parse a document in any layout into a typed value, or null if any field is invalid.

    Nested values are parsed level by level, so only the last value of a duplicate key is validated.
    """
    source = col(text)
    if money_keys := {leaf.path[-1] for leaf in shape.leaves() if leaf.kind == MONEY}:
        # Quote numeric amounts, or the parser would lose precision by reading them as doubles.
        source = regexp_replace(
            source, f"({_member_name_pattern(money_keys)})({_NUMBER})", '$1"$2"'
        )
    if nested_keys := {name for leaf in shape.leaves() for name in leaf.path[:-1]}:
        # Invalidate strings where a nested value is expected, so double-encoded JSON is rejected.
        source = regexp_replace(source, f'{_member_name_pattern(nested_keys)}"', "$0!")
    if variant_keys := {
        leaf.path[-1] for leaf in shape.leaves() if leaf.kind.parsed_type == "variant"
    }:
        # Nested values and huge numbers are never valid in a string or integer field. Move them
        # to an unknown field, which the parser skips, so they cannot cause a stack overflow.
        invalid_pattern = (
            rf"{_member_name_pattern(variant_keys)}(?=[\[{{]|[-+.\deE]{{40}})"
        )
        source = regexp_replace(source, invalid_pattern, '$0false,"":')
    return shape.checked(
        bind(source, lambda sanitized: _drop_unknown_fields(sanitized, shape))
    )


def _drop_unknown_fields(text: Column, shape: Shape) -> Column:
    """Drop unknown fields from long documents, as they may be too deep to parse level by level."""

    def to_ddl(node: Shape) -> str:
        if isinstance(node, Object):
            members = (
                f"{name}:{to_ddl(member)}" for name, member in node.members.items()
            )
            return f"struct<{','.join(members)}>"
        if isinstance(node, ListOf):
            return f"array<{to_ddl(node.element)}>"
        return node.parsed_type

    pruned_json = to_json(parse_strict(text, to_ddl(shape)))
    return coalesce(when(octet_length(text) > 2 * _MAX_COPIED_DEPTH, pruned_json), text)


class Decoder:
    """Decodes a JSON string column into typed columns without failing on malformed input.

    `shapes` maps mutually exclusive SQL conditions to the shape expected in matching rows.
    The result has `readable`, `usual_layout` and one column per scalar field, named in snake case;
    a field inside an array becomes an array column named `<field>_list`. Fields are null in
    malformed rows and in rows whose shape does not define them.
    """

    def __init__(self, text: str, shapes: Mapping[str, Shape]) -> None:
        is_canonical = col("usual_layout")
        matches: list[Column] = []
        leaf_sources: dict[Leaf, list[tuple[Column, str]]] = {}
        self._parsed: dict[str, Column] = {}
        for index, (condition, shape) in enumerate(shapes.items()):
            applies = expr(condition)
            parsed_col = f"_parsed_{index}"
            matches.append(applies & col(text).rlike(rf"\A{shape.usual}\z"))
            self._parsed[parsed_col] = when(
                ~is_canonical & applies, _parse_and_validate(text, shape)
            )
            for leaf in shape.leaves():
                leaf_sources.setdefault(leaf, []).append(
                    (applies, ".".join((parsed_col, *leaf.path)))
                )

        self._usual = coalesce(reduce(or_, matches), lit(False))
        fields = {"readable": reduce(or_, map(isnotnull, self._parsed), is_canonical)}
        for leaf, sources in leaf_sources.items():
            conditions, paths = zip(*sources)
            fast_path = when(
                is_canonical & reduce(or_, conditions), _extract_field(text, leaf)
            )
            fields[leaf.column] = fast_path.otherwise(coalesce(*paths))
        self._fields = alias_columns(**fields)

    def __call__(self, df: DataFrame) -> DataFrame:
        parsed = with_columns_no_pushdown(
            df.withColumn("usual_layout", self._usual), **self._parsed
        )
        return parsed.select("*", *self._fields).drop(*self._parsed)
