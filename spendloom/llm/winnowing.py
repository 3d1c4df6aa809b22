"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only.

Every `gram` consecutive words are hashed, and of every `window` consecutive hashes the least is kept with its position.
Two texts that share `gram + window - 1` consecutive words are then sure to share a kept hash inside that passage, and
fewer than `gram` shared words never give one. Case, punctuation and spacing are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from spendloom.functions.evaluation import bind_once
from spendloom.functions.text import ColumnOrName, as_column
from spendloom.llm.tables import sanitize_text

NGRAM_SIZE = 5
WINDOW_SIZE = 8

# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]++|[{_CJK_RANGES}]"


def _rolling_hashes(codes: Column, gram: int) -> Column:
    """The cyclic polynomial hash of each `gram` consecutive codes. Too few codes are filled up with zeros.

    Rolling a word in turns the hash left by one bit and adds the word's code without carry. Arrays have no running
    scan, so the words are rolled in at all positions at once; that gives the values of the usual left-to-right pass.
    """
    count = greatest(size(codes) - (gram - 1), lit(1))

    def rolled(value: Column, code: Column) -> Column:
        turned = shiftleft(value, 1).bitwiseOR(shiftrightunsigned(value, 63))
        return turned.bitwiseXOR(coalesce(code, lit(0)))

    hashes = F.slice(codes, 1, count)
    for step in range(1, gram):
        hashes = zip_with(hashes, F.slice(codes, step + 1, count), rolled)
    return hashes


def _window_minima(hashes: Column, window: int) -> Column:
    """The least hash of each window, the rightmost of equal ones, with its position. Each is listed once.

    Windows grow by doubling: the winner of a wide window is the better of the winners of two narrower ones.
    """
    count = size(hashes)
    steps = [
        min(1 << level, window - (1 << level))
        for level in range((window - 1).bit_length())
    ]

    def better(left: Column, right: Column) -> Column:
        return when(hashes[right] <= hashes[left], right).otherwise(left)

    def widened(winners: Column, step: Column) -> Column:
        return zip_with(winners, F.slice(winners, step + 1, count), better)

    winners = aggregate(
        lit(steps).cast("array<int>"),
        transform(hashes, lambda _, place: place),
        widened,
    )
    chosen = array_distinct(F.slice(winners, 1, greatest(count - (window - 1), lit(1))))
    return transform(
        chosen,
        lambda place: struct(place.alias("position"), hashes[place].alias("hash")),
    )


def fingerprint(
    text: ColumnOrName, gram: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """The text's fingerprint: an array of `position` (in words, from 0) and 64-bit `hash`, in the order of the text.

    A text that is too short for a whole window or gram has one entry. A text without words, or null, has none.
    """
    if min(gram, window) < 1:
        raise ValueError("The gram and the window must be positive")
    words = regexp_extract_all(lower(sanitize_text(text)), lit(_WORD_PATTERN), 0)
    hashes = bind_once(
        transform(words, lambda word: xxhash64(word)),
        lambda codes: _rolling_hashes(codes, gram),
    )
    return bind_once(hashes, lambda bound: _window_minima(bound, window))


def build_fingerprint_index(
    docs: DataFrame, gram: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """One row of `doc_id`, `position` and `hash` per entry of each row's fingerprint, as an index of passages."""
    return docs.select("doc_id", inline(fingerprint("text", gram, window)))


def fingerprint_similarity(one: ColumnOrName, other: ColumnOrName) -> Column:
    """The share of two fingerprints' distinct hashes that both have, from 0 to 1. Two empty ones are alike."""
    left = as_column(one)["hash"]
    right = as_column(other)["hash"]
    shared = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(shared, lit(1.0))


def format_fingerprint(entries: ColumnOrName) -> Column:
    """A fingerprint as text: `position:hash` for each entry, with the hash in hexadecimal."""
    written = transform(
        entries, lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"]))
    )
    return array_join(written, " ")
