"""Detection of benchmark items in a corpus, including copies with substituted numbers, names and units.

Sliding windows over canonical templates (see `templates`) are hash-joined between the corpus and the benchmark. Matches
at the same relative offset are merged into a passage. A passage only counts if its slots are substituted consistently:
a name or number repeated in the item maps to one value in the document, and distinct values stay distinct.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
)

from spendloom.llm.arrays import rebatch_by_bytes
from spendloom.llm.tables import select_document_texts, row_key, unique_column_name
from spendloom.llm.templates import MIN_FIXED_WORDS, NAME, WORD, Templates
from spendloom.primitives.joins import join_summary
from spendloom.primitives.scratch import stage

# Cap the Bloom filter of benchmark windows at 32 MB. Extra false positives only send more windows to the join.
_MAX_FILTER_BITS = 1 << 28

# A window that occurs more often than this in the benchmark is boilerplate, such as a common question prefix.
STOCK_PHRASE_USES = 16

_WINDOW_SCHEMA = "key string, id long, n_words long, place long, window long, values array<long>, kinds array<tinyint>"


@dataclass(frozen=True)
class ContaminationRules:
    """A document leaks an item if consistent passages cover at least `min_coverage` or `min_words` of the item's words.

    A passage's consistency is the smaller of its two sides' distinct slot value counts, divided by the number of
    distinct value pairs.
    """

    window: int = 8
    min_coverage: float = 0.6
    min_words: int = 13
    min_consistency: float = 0.75

    def __post_init__(self) -> None:
        if self.window < MIN_FIXED_WORDS:
            raise ValueError(f"A window needs at least {MIN_FIXED_WORDS} words")

    def suffice(self, matched_words: Column, item_words: Column) -> Column:
        """Check whether an item's matched word count meets either leak threshold."""
        return (matched_words / item_words >= self.min_coverage) | (
            matched_words >= self.min_words
        )


def _build_window_batch(
    rows: pa.RecordBatch,
    templates: Templates,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    words = templates.words
    text_idx = words.texts_of(starts)
    word_idx = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1) * width
    return pa.record_batch(
        {
            "key": rows["key"].take(text_idx),
            "id": rows["doc_id"].take(text_idx),
            "n_words": np.diff(words.offsets)[text_idx],
            "place": starts - words.offsets[text_idx],
            "window": hashes.view(np.int64),
            "values": pa.ListArray.from_arrays(
                offsets, words.hashes[word_idx].view(np.int64)
            ),
            "kinds": pa.ListArray.from_arrays(
                offsets, templates.kinds[word_idx].view(np.int8)
            ),
        }
    )


def _extract_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Extract all windows from the benchmark items. An item shorter than `window` forms a single, shorter window."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            templates = Templates.of(batch["text"])
            lengths = np.diff(templates.words.offsets)
            for width, starts, hashes in templates.windows(
                range(MIN_FIXED_WORDS, window + 1)
            ):
                is_max_width = (
                    np.minimum(lengths[templates.words.texts_of(starts)], window)
                    == width
                )
                yield _build_window_batch(
                    batch, templates, width, starts[is_max_width], hashes[is_max_width]
                )

    items = select_document_texts(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    return items.withColumn("key", row_key()).mapInArrow(
        extract_windows, _WINDOW_SCHEMA
    )


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter as a byte array. Each window sets two bits, one for each half of its hash."""
    n_bits = min(1 << (256 * n_windows + 64).bit_length(), _MAX_FILTER_BITS)
    halves = array(col("window"), shiftrightunsigned("window", 32))
    set_bits = windows.select(explode(halves).alias("half")).select(
        col("half").bitwiseAND(n_bits - 1).alias("bit")
    )
    bitmasks = (
        set_bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bloom.view(np.uint8)


def _extract_document_windows(
    docs: DataFrame, bloom: np.ndarray, widths: Sequence[int]
) -> DataFrame:
    """Extract the document windows that pass the benchmark's Bloom filter."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            templates = Templates.of(batch["text"])
            for width, starts, hashes in templates.windows(widths):
                for shift in (0, 32):
                    bit = (hashes >> shift).view(np.int64) & (8 * len(bloom) - 1)
                    hits = np.flatnonzero(bloom[bit >> 3] >> (bit & 7) & 1)
                    starts, hashes = starts[hits], hashes[hits]
                if len(starts):
                    yield _build_window_batch(batch, templates, width, starts, hashes)

    return (
        select_document_texts(docs)
        .withColumn("key", row_key())
        .mapInArrow(extract_windows, _WINDOW_SCHEMA)
    )


def _covered_positions(place: Column, values: Column) -> Column:
    return sequence(place, place + size(values) - 1)


def _find_boilerplate_windows(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return the boilerplate windows of items that cannot meet a leak threshold on boilerplate alone."""
    frequent_windows = (
        items.groupBy("window").count().where(col("count") > STOCK_PHRASE_USES)
    )
    boilerplate = join_summary(items, frequent_windows, ["window"], "left_semi")
    positions = boilerplate.select(
        "key",
        "n_words",
        explode(_covered_positions(col("place"), col("values"))).alias("place"),
    )
    coverage = positions.groupBy("key", "n_words").agg(
        size(collect_set("place")).alias("words")
    )
    return boilerplate.join(
        coverage.where(~rules.suffice(col("words"), col("n_words"))), "key", "left_semi"
    )


def _matching_windows(
    found: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return all matching windows, as `doc` and `item` structs, for every document-item pair that could be a leak.

    Joining on a boilerplate window would produce the cross product of the documents and items that contain it. It is
    therefore only looked up for candidate pairs that share some other window, as every leak must.
    """

    def prepare_side(windows: DataFrame, name: str) -> DataFrame:
        details = struct("id", "n_words", "place", "values", "kinds").alias(name)
        return windows.select("window", col("key").alias(f"{name}_key"), details)

    boilerplate = stage(_find_boilerplate_windows(items, rules))
    if boilerplate.isEmpty():
        return prepare_side(found, "doc").join(prepare_side(items, "item"), "window")
    docs = prepare_side(stage(found), "doc")
    matches = docs.join(
        prepare_side(
            stage(items.join(boilerplate, ["key", "window"], "left_anti")), "item"
        ),
        "window",
    )
    candidates = matches.select("doc_key", "item_key").distinct()
    return matches.unionByName(
        candidates.join(prepare_side(boilerplate, "item"), "item_key").join(
            docs, ["doc_key", "window"]
        )
    )


def _count_distinct_values(values: Column) -> Column:
    return size(array_distinct(values))


def _find_leaks_by_row_key(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    item_windows = stage(_extract_item_windows(benchmark, rules.window))
    n_windows, widths = item_windows.agg(
        count("*"), collect_set(size("values"))
    ).first()
    doc_windows = _extract_document_windows(
        docs, _build_bloom_filter(item_windows, n_windows), sorted(widths)
    )
    pairs = arrays_zip(
        col("item.kinds").alias("kind"),
        col("item.values").alias("was"),
        col("doc.values").alias("is"),
    )
    # A window that matched on literal values has no slots, so it cannot lower the consistency of its passage.
    is_template = (
        size(F.filter("item.kinds", lambda kind: kind.isin(WORD, NAME)))
        >= MIN_FIXED_WORDS
    )
    matches = _matching_windows(doc_windows, item_windows, rules).select(
        col("doc_key").alias("key"),
        col("doc.id").alias("doc_id"),
        col("item_key").alias("item"),
        col("item.id").alias("item_id"),
        col("item.n_words").alias("item_words"),
        (col("doc.place") - col("item.place")).alias("shift"),
        _covered_positions(col("item.place"), col("item.values")).alias("covered"),
        when(is_template, F.filter(pairs, lambda pair: pair["kind"] != WORD))
        .otherwise(array())
        .alias("slots"),
    )
    # Every array collected below is bounded by the item's length, however often a document repeats the item.
    group_cols = ("key", "doc_id", "item", "item_id", "item_words")
    passages = matches.groupBy(*group_cols, "shift").agg(
        *(
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in ("covered", "slots")
        )
    )
    n_distinct = least(
        _count_distinct_values(col("slots.was")),
        _count_distinct_values(col("slots.is")),
    )
    has_substitution = exists("slots", lambda slot: slot["was"] != slot["is"])
    return (
        passages.where(n_distinct >= rules.min_consistency * size("slots"))
        .select(
            *group_cols,
            has_substitution.alias("changed"),
            explode("covered").alias("place"),
        )
        .groupBy(*group_cols)
        .agg(
            size(collect_set("place")).alias("matched_words"),
            bool_or("changed").alias("reparameterised"),
        )
        .withColumn("coverage", col("matched_words") / col("item_words"))
        .where(rules.suffice(col("matched_words"), col("item_words")))
        .drop("item", "item_words")
    )


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the item's `matched_words` and `coverage`.

    `reparameterised` is true if any slot value was substituted. `benchmark` needs `item_id` and `text` columns. Null
    and empty texts never match, nor do items of fewer than four words, counting numbers and units. In a window with
    fewer than four other words, numbers and units must match exactly. Duplicate rows on either side count once, and
    null ids are preserved.
    """
    return _find_leaks_by_row_key(docs, benchmark, rules).drop("key")


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return each input row's `doc_id`, `contaminated` flag, leaked item count (`n_items`) and maximum `coverage`."""
    aggregations = count("*").alias("n_items"), F.max("coverage").alias("coverage")
    leaks = stage(
        _find_leaks_by_row_key(docs, benchmark, rules).groupBy("key").agg(*aggregations)
    )
    joined = docs.select(col("doc_id").cast("bigint"), row_key().alias("key")).join(
        leaks, "key", "left"
    )
    report = joined.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "coverage"
    )
    return report.fillna(0, ["n_items", "coverage"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that leak any benchmark item and return the rest unchanged."""
    join_key = unique_column_name(docs, "key")
    leak_keys = stage(
        _find_leaks_by_row_key(docs, benchmark, rules)
        .select(col("key").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(leak_keys, join_key, "left_anti")
        .drop(join_key)
    )
