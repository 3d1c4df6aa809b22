"""Replacing personal data in texts by pseudonyms of the same format, in built-in functions only.

A pseudonym depends on the value and a secret key alone. Equal values therefore stay linked across documents and runs,
different values never merge, no table of values is kept anywhere, and no shuffle is needed. Whoever has the key can
undo it, so the result is pseudonymous, not anonymous. A digest that serves as well as the key appears in the query's
plan.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    forall,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spendloom.functions.evaluation import bind_once
from spendloom.llm.feistel import feistel_permute
from spendloom.llm.personal_formats import PII_FORMATS, PiiFormat, interleave


def _select_by_format(
    number: Column, formats: Sequence[PiiFormat], result: Callable[[PiiFormat], Column]
) -> Column:
    return coalesce(
        *(when(number == place, result(form)) for place, form in enumerate(formats))
    )


def _pseudonymize_match(
    value: Column, key: str, formats: Sequence[PiiFormat], undo: bool
) -> Column:
    """The `kind` and new `text` of a match, or null if it fails its format's validation."""

    def of_format(number: Column) -> Column:
        kind = _select_by_format(number, formats, lambda form: lit(form.kind))

        def of_fields(fields: Column) -> Column:
            offsets = feistel_permute(
                fields["offset"], fields["size"], concat(lit(key), kind), undo
            )
            moved = zip_with(fields["low"], offsets, lambda low, offset: low + offset)
            text = bind_once(
                moved,
                lambda new: _select_by_format(
                    number, formats, lambda form: form.rewritten(value, new)
                ),
            )
            is_valid = forall(fields, lambda field: field.isNotNull())
            return when(is_valid, struct(kind.alias("kind"), text.alias("text")))

        return bind_once(
            _select_by_format(number, formats, lambda form: form.fields(value)),
            of_fields,
        )

    matching = (
        when(value.rlike(rf"\A(?:{form.pattern})\z"), place)
        for place, form in enumerate(formats)
    )
    return bind_once(coalesce(*matching), of_format)


def _replace_pii(secret: str, formats: Sequence[PiiFormat], undo: bool) -> Column:
    """The new `text`, and the `kinds` of the values that were replaced in it, one entry for each."""
    if not secret:
        raise ValueError("Pseudonyms need a secret key")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = rf"(?<![\p{{L}}\d])(?:{'|'.join(form.pattern for form in formats)})(?:(?![\p{{L}}\d])|(?=T\d\d:))"
    text = make_valid_utf8(col("text").cast("string"))

    def of_matches(matches: Column) -> Column:
        def of_pseudonyms(pseudonyms: Column) -> Column:
            kinds = coalesce(array_compact(pseudonyms["kind"]), array())
            values = zip_with(
                pseudonyms["text"], matches, lambda new, old: coalesce(new, old)
            )
            rewritten = when(
                size(kinds) > 0, interleave(split(text, pattern), values)
            ).otherwise(text)
            return struct(rewritten.alias("text"), kinds.alias("kinds"))

        return bind_once(
            transform(
                matches, lambda value: _pseudonymize_match(value, key, formats, undo)
            ),
            of_pseudonyms,
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), of_matches)


def with_pseudonyms(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """The rows with pseudonyms in their `text`.

    Card, bank account, phone and social security numbers, IPv4 addresses and dates are validated first, and become
    other valid ones. Email addresses and credentials keep their shape. Everything else, such as a number that fails
    its check, stays as it is. A null text stays null. Each row is handled by itself, whatever its id.
    """
    return docs.withColumn("text", _replace_pii(secret, formats, undo=False)["text"])


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Each row's `doc_id` and `text` as in `with_pseudonyms`, with `n_pseudonyms` and their sorted distinct `kinds`."""
    replaced = docs.select(
        "doc_id", inline(array(_replace_pii(secret, formats, undo=False)))
    )
    return replaced.withColumns(
        {"n_pseudonyms": size("kinds"), "kinds": sort_array(array_distinct("kinds"))}
    )


def depseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Undo `with_pseudonyms`. Only leading zeros in dates are not restored: numeric dates get them, others do not."""
    return docs.withColumn("text", _replace_pii(secret, formats, undo=True)["text"])
