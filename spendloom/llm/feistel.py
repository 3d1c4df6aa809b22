"""A keyed permutation of lists of numbers that each stay within their own range, in built-in functions only.

It is an alternating Feistel network. A round hashes the key with the numbers at the even places and shifts those at the
odd places by the result, or the other way round. The hashed half is unchanged, so every round can be undone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

from spendloom.functions.evaluation import bind_once

ROUNDS = 10


def feistel_permute(
    numbers: Column, sizes: Column, key: Column, undo: bool = False
) -> Column:
    """Map an array of two or more numbers, each from 0 up to its size, to another such array, or back again."""

    def one_round(state: Column, round_no: Column) -> Column:
        def moves(place: Column) -> Column:
            return (place + round_no) % 2 == 0

        def shifted(seed: Column) -> Column:
            def shift(number: Column, place: Column) -> Column:
                drawn = conv(
                    substring(sha2(concat_ws(":", seed, place), 256), 1, 15), 16, 10
                ).cast("bigint")
                moved = pmod(number - drawn if undo else number + drawn, sizes[place])
                return when(moves(place), moved).otherwise(number)

            return transform(state, shift)

        resting = F.filter(state, lambda _, place: ~moves(place))
        message = concat_ws(
            ":", key, round_no, sizes.cast("string"), resting.cast("string")
        )
        return bind_once(sha2(message, 256), shifted)

    rounds = sequence(lit(1), lit(ROUNDS))
    return aggregate(
        reverse(rounds) if undo else rounds, numbers.cast("array<bigint>"), one_round
    )
