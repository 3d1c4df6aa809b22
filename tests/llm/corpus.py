"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er on it us".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    sentences = []
    while num_words > 0:
        length = min(rng.randint(3, 14), num_words)
        num_words -= length
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


# Covers nulls, empty and very long texts, a duplicate ID, a duplicate row, and the min and max 64-bit IDs.
EDGE_CASE_ROWS = [
    (1, prose(1, 80)),
    (1, prose(1, 80)),
    (2, prose(2, 60)),
    (2, prose(3, 60)),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "x"),
    (7, "größte 東京 😀 \x00 é <|endoftext|> end"),
    (8, prose(4, 30_000)),
    (9, "ab" * 4000),
    (None, prose(5, 40)),
    (None, None),
    (-(2**63), prose(6, 20)),
    (2**63 - 1, prose(7, 20)),
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "place",
    "slice",
    "content",
    "label",
    "score",
    "start",
    "window",
    "kinds",
    "licenses",
    "Group",
)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus extra columns that test for name collisions."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]
    return spark.createDataFrame(
        padded_rows, f"doc_id long, text string, {extra_schema}"
    ).coalesce(num_partitions)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `label`."""
    return spark.createDataFrame(list(rows), "doc_id long, label int").coalesce(1)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
