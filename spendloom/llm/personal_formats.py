"""PII formats: how each is detected, validated, parsed into numeric fields and rebuilt from them."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    get,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from spendloom.functions.evaluation import bind_once

# A half-open integer range [low, high). Pseudonymization keeps each field within its original span.
Span = tuple[int, int]


def _code_point_spans(*spans: str) -> tuple[Span, ...]:
    return tuple((ord(first), ord(last) + 1) for first, last in spans)


_DIGIT_SPANS = _code_point_spans("09")
_ALPHANUMERIC_SPANS = _code_point_spans("09", "AZ", "az")
_HEX_PRESERVING_SPANS = _code_point_spans("09", "AF", "GZ", "af", "gz")

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"

# The years 1900 to 2099 contain exactly 17 * 4,297 days.
_MIN_DATE = date(1900, 1, 1)
_DAY_ROWS, _DAY_COLUMNS = 17, 4297

# One- and two-digit country calling codes are listed explicitly; all others have three digits.
_CALLING_CODE_PATTERN = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)

_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)


def interleave(segments: Column, items: Column) -> Column:
    """Concatenate the segments into one string, inserting an item between each adjacent pair."""
    return array_join(
        zip_with(segments, items, lambda segment, item: concat_ws("", segment, item)),
        "",
    )


def _encode_field(number: Column, spans: Sequence[Span]) -> Column:
    """Encode a number as its span's `low` bound and `size` plus its `offset` in it, or null if no span contains it."""

    def encode_in_span(low: int, high: int) -> Column:
        parts = (
            lit(low).alias("low"),
            lit(high - low).alias("size"),
            (number - low).cast("int").alias("offset"),
        )
        return when(number.between(low, high - 1), struct(*parts))

    return coalesce(*(encode_in_span(*span) for span in spans))


@dataclass(frozen=True)
class PiiFormat:
    """Base class for a PII format matched by `pattern`.

    Formats of the same `kind` map equal values to equal pseudonyms, regardless of formatting.
    """

    kind: str
    pattern: str

    def fields(self, value: Column) -> Column:
        """Parse the value into `_encode_field` structs. A null array or element means the value is invalid."""
        raise NotImplementedError

    def rewritten(self, value: Column, numbers: Column) -> Column:
        """Return the value with its fields replaced by `numbers`."""
        raise NotImplementedError


@dataclass(frozen=True)
class CharacterFormat(PiiFormat):
    """A format with one field per letter or digit that matches `symbol` after the `kept` prefix.

    Each replacement stays in the original character's class.
    """

    classes: Sequence[Span] = _ALPHANUMERIC_SPANS
    kept: str = ""
    symbol: str = "[0-9A-Za-z]"

    def is_valid(self, value: Column) -> Column:
        """Apply any validation that the pattern alone cannot express."""
        return lit(True)

    def fields(self, value: Column) -> Column:
        chars = regexp_extract_all(self._body(value), lit(self.symbol), 0)
        return when(
            self.is_valid(value),
            transform(chars, lambda char: _encode_field(F.ascii(char), self.classes)),
        )

    def rewritten(self, value: Column, numbers: Column) -> Column:
        body = interleave(
            split(self._body(value), self.symbol),
            transform(numbers, lambda code: F.char(code)),
        )
        return concat(regexp_extract(value, rf"\A(?:{self.kept})", 0), body)

    def _body(self, value: Column) -> Column:
        return regexp_replace(value, rf"\A(?:{self.kept})", "")


class CardFormat(CharacterFormat):
    """A payment card number. It must pass the Luhn check, and its pseudonym gets a valid check digit."""

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(value) % 10 == 0

    def rewritten(self, value: Column, numbers: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            return concat_ws(
                "", payload, pmod(-self._luhn_sum(concat(payload, lit("0"))), 10)
            )

        return bind_once(
            regexp_replace(super().rewritten(value, numbers), r"\d\z", ""),
            append_check_digit,
        )

    @staticmethod
    def _luhn_sum(value: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 0, digit)
                .otherwise(translate(digit, "0123456789", "0246813579"))
                .cast("int")
            )

        digits = reverse(regexp_extract_all(value, lit(r"\d"), 0))
        return aggregate(
            transform(digits, weight_digit), lit(0), lambda acc, digit: acc + digit
        )


class BankAccountFormat(CharacterFormat):
    """An IBAN. It must pass the mod-97 check, and its pseudonym gets valid check digits."""

    def is_valid(self, value: Column) -> Column:
        return (self._remainder(value) == 1) & substring(value, 3, 2).between(
            "02", "98"
        )

    def rewritten(self, value: Column, numbers: Column) -> Column:
        def set_check_digits(iban: Column) -> Column:
            check_digits = 98 - self._remainder(overlay(iban, lit("00"), 3))
            return overlay(iban, lpad(check_digits.cast("string"), 2, "0"), 3)

        return bind_once(super().rewritten(value, numbers), set_check_digits)

    @staticmethod
    def _remainder(value: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            return (
                remainder * when(char <= "9", 10).otherwise(100)
                + conv(char, 36, 10).cast("int")
            ) % 97

        rotated = regexp_replace(value, r"\A(....)(.*)", "$2$1")
        return aggregate(
            regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder
        )


@dataclass(frozen=True)
class NumberFormat(PiiFormat):
    """A format with one field per match of `number`.

    Each field must fall within one of the spans for its position, and its width is preserved.
    """

    number: str
    spans: Sequence[Sequence[Span]]

    def fields(self, value: Column) -> Column:
        def encode_matches(matches: Column) -> Column:
            numbers = (
                get(matches, index).cast("int") for index in range(len(self.spans))
            )
            return array(*map(_encode_field, numbers, self.spans))

        return bind_once(regexp_extract_all(value, lit(self.number), 0), encode_matches)

    def rewritten(self, value: Column, numbers: Column) -> Column:
        matches = regexp_extract_all(value, lit(self.number), 0)
        replacements = zip_with(
            matches,
            numbers,
            lambda old, new: lpad(new.cast("string"), length(old), "0"),
        )
        return interleave(
            split(regexp_replace(value, self.number, "#"), "#"), replacements
        )


@dataclass(frozen=True)
class DateFormat(PiiFormat):
    """A date from 1900 to 2099. `layout` gives the order of its parts as y, m and d, with M for a month name."""

    layout: str

    def fields(self, value: Column) -> Column:
        def to_day_offset(parts: Column) -> Column:
            year, month, day = (
                parts[self.layout.lower().index(part)] for part in "ymd"
            )
            month = (
                array_position(split(lit(" ".join(_MONTHS)), " "), month)
                if "M" in self.layout
                else month
            )
            return datediff(
                concat_ws("-", year, month, day).try_cast("date"), lit(_MIN_DATE)
            )

        def encode_day_offset(days: Column) -> Column:
            row = floor(days / _DAY_COLUMNS)
            column = days % _DAY_COLUMNS
            return array(
                _encode_field(row, [(0, _DAY_ROWS)]),
                _encode_field(column, [(0, _DAY_COLUMNS)]),
            )

        return bind_once(
            bind_once(regexp_extract_all(value, lit(r"\w+"), 0), to_day_offset),
            encode_day_offset,
        )

    def rewritten(self, value: Column, numbers: Column) -> Column:
        new_date = date_add(
            lit(_MIN_DATE), (numbers[0] * _DAY_COLUMNS + numbers[1]).cast("int")
        )
        year, month, day_of_month = (
            split(new_date.cast("string"), "-")[index] for index in range(3)
        )
        parts = {
            "y": year,
            "m": month,
            "M": split(lit(" ".join(_MONTHS)), " ")[F.month(new_date) - 1],
            "d": F.day(new_date).cast("string") if "M" in self.layout else day_of_month,
        }
        return interleave(
            split(value, r"\w+"), array(*(parts[part] for part in self.layout))
        )


def _with_number_boundaries(pattern: str, separator: str) -> str:
    """Add lookarounds so the pattern does not match inside a longer series of `separator`-delimited numbers."""
    return rf"(?<!\d{re.escape(separator)}){pattern}(?!{re.escape(separator)}\d)"


_OCTET_SPANS = ((0, 10), (10, 100), (100, 256))
_PHONE_EXCHANGE_SPANS = ((0, 200), (200, 1000))

# Order matters: if several formats match at the same position, the first takes precedence.
PII_FORMATS: tuple[PiiFormat, ...] = (
    CharacterFormat(
        "email",
        r"(?<![._%+-])[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        symbol=r"[0-9A-Za-z](?=.*\.)",
    ),
    CharacterFormat(
        "secret",
        rf"{_SECRET_LABEL_PATTERN}(?=[A-Za-z_+/-]*+\d)[\w+/-]{{8,}}+",
        _HEX_PRESERVING_SPANS,
        _SECRET_LABEL_PATTERN,
    ),
    CharacterFormat("secret", r"A[KS]IA[0-9A-Z]{16}", kept="...."),
    BankAccountFormat(
        "bank_account",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: \d{1,3})?)",
        kept="....",
    ),
    CardFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _DIGIT_SPANS,
        kept=r"\d",
        symbol=r"\d(?!\z)",
    ),
    NumberFormat(
        "national_id",
        _with_number_boundaries(r"\d{3}-\d\d-\d{4}", "-"),
        r"\d+",
        (((1, 666), (667, 900)), ((1, 100),), ((1, 10_000),)),
    ),
    NumberFormat(
        "phone",
        r"\+1 ?\d{10}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+1 \(?\d{3}\)? \d{3} \d{4}",
        r"\d{4}\z|\d{3}(?=\D*(?:\d{3}\D*)?\d{4}\z)",
        (_PHONE_EXCHANGE_SPANS, _PHONE_EXCHANGE_SPANS, ((0, 10_000),)),
    ),
    CharacterFormat(
        "phone",
        rf"{_CALLING_CODE_PATTERN}(?:[ .()-]{{0,2}}\d){{7,12}}",
        _DIGIT_SPANS,
        _CALLING_CODE_PATTERN,
    ),
    NumberFormat(
        "ip_address",
        _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}", "."),
        r"\d+",
        (_OCTET_SPANS,) * 4,
    ),
    DateFormat("date", _with_number_boundaries(r"\d{4}-\d\d-\d\d", "-"), "ymd"),
    DateFormat("date", _with_number_boundaries(r"\d\d?/\d\d?/\d{4}", "/"), "mdy"),
    DateFormat("date", _with_number_boundaries(r"\d\d?\.\d\d?\.\d{4}", "."), "dmy"),
    DateFormat("date", rf"{_MONTH_PATTERN} \d\d?, \d{{4}}", "Mdy"),
    DateFormat("date", rf"\d\d? {_MONTH_PATTERN} \d{{4}}", "dMy"),
)
