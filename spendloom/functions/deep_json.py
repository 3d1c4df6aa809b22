"""Flatten deeply nested JSON so that Spark's recursive parser and writer can handle it.

Each object or array nested just beyond `MAX_PRESERVED_DEPTH` becomes a flat array of itself and all its descendant
containers, each with its child containers replaced by a 0 placeholder. Every key and value is preserved, and the
output is valid JSON only if the input was.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from spendloom.functions.evaluation import bind_once

MAX_PRESERVED_DEPTH = 256

JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

_NON_BRACKET_PATTERN = rf'{JSON_STRING_PATTERN}|[^"\[\]{{}}]++'
_LAST_LEVEL_SENTINEL = 2**31 - 1


def may_exceed_max_depth(text: Column) -> Column:
    """Check whether the JSON may need flattening by counting the brackets left after removing its innermost levels."""
    brackets = translate(regexp_replace(text, _NON_BRACKET_PATTERN, ""), "{}", "[]")
    outer_brackets = aggregate(
        array_repeat(lit("[]"), 8), brackets, lambda acc, pair: replace(acc, pair)
    )
    return length(outer_brackets) > MAX_PRESERVED_DEPTH


def flatten_deep_json(text: Column) -> Column:
    """Flatten a JSON string to at most `MAX_PRESERVED_DEPTH` + 2 nesting levels."""

    def flatten_tokens(tokens: Column) -> Column:
        def reorder_by_level(levels: Column) -> Column:
            subtree_starts = zip_with(
                tokens,
                levels,
                lambda token, level: (_is_opening_bracket(token) & (level == 1)).cast(
                    "int"
                ),
            )
            fragments = transform(
                _prefix_sum(subtree_starts),
                lambda subtree_id, i: _build_keyed_fragments(
                    tokens[i], subtree_id, levels[i], i
                ),
            )
            return array_join(sort_array(flatten(fragments))["text"], "")

        depth_deltas = transform(
            tokens,
            lambda token: when(_is_opening_bracket(token), 1)
            .when(_is_closing_bracket(token), -1)
            .otherwise(0),
        )
        depths = _prefix_sum(depth_deltas)
        levels = zip_with(
            tokens,
            depths,
            lambda token, depth: depth
            + _is_closing_bracket(token).cast("int")
            - MAX_PRESERVED_DEPTH,
        )
        return bind_once(levels, reorder_by_level)

    return bind_once(
        regexp_extract_all(text, lit(f"{_NON_BRACKET_PATTERN}|."), 0), flatten_tokens
    )


def _is_opening_bracket(token: Column) -> Column:
    return token.isin("[", "{")


def _is_closing_bracket(token: Column) -> Column:
    return token.isin("]", "}")


def _build_keyed_fragments(
    token: Column, subtree_id: Column, level: Column, position: Column
) -> Column:
    """Build the output fragments for a token at `level` past the preserved depth, keyed to sort by subtree and level."""

    def build_fragment(sort_level: Column, text: Column) -> Column:
        return struct(
            subtree_id.alias("part"),
            sort_level.alias("level"),
            position.alias("place"),
            text.alias("text"),
        )

    last_level = lit(_LAST_LEVEL_SENTINEL)
    return (
        when(level < 1, array(build_fragment(last_level, token)))
        .when(
            _is_opening_bracket(token) & (level == 1),
            array(build_fragment(level, concat(lit("["), token))),
        )
        .when(
            _is_opening_bracket(token),
            array(
                build_fragment(level - 1, lit(" 0 ")),
                build_fragment(level, concat(lit(","), token)),
            ),
        )
        .when(
            _is_closing_bracket(token) & (level == 1),
            array(build_fragment(level, token), build_fragment(last_level, lit("]"))),
        )
        .otherwise(array(build_fragment(level, token)))
    )


def _prefix_sum(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sum with a Hillis-Steele scan (offsets 1, 2, 4, ...)."""

    def scan_step(sums: Column, offset: Column) -> Column:
        next_sums = transform(
            sums, lambda total, i: total + coalesce(get(sums, i - offset), lit(0))
        )
        return when(offset < size(sums), next_sums).otherwise(sums)

    return aggregate(
        expr("transform(sequence(0, 30), bit -> shiftleft(1, bit))"), numbers, scan_step
    )
