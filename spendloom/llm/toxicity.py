"""Document-level toxicity scoring on deobfuscated text (see `deobfuscation`).

The model learns a weighted lexicon of words and stems from labelled documents in any language. A text's evidence is
the maximum sum of weights over a sliding window, so a short toxic passage is not diluted by a long clean text and
scattered incidental matches do not accumulate. A logistic function converts the evidence to a probability.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    desc,
    explode,
    first,
    least,
    lit,
    log,
    row_number,
    substring,
    when,
    xxhash64,
)

from spendloom.llm.arrays import lengths_to_offsets, apply_text_udf, ranges, run_offsets
from spendloom.llm.deobfuscation import Restorer, fit_restorer, split_words
from spendloom.llm.tables import sample_labelled_examples, sanitize_text
from spendloom.primitives.picking import last_per_key
from spendloom.primitives.scratch import short_lived_scratch, stage

THRESHOLD = 0.7
PASSAGE_WORDS = 200

# A term is either a word prefix of one of these lengths or a whole word followed by the end marker.
STEM_LENGTHS = range(4, 10)
WORD_END = "$"

# Minimum support (log-likelihood ratio against chance) and weight (log odds ratio) for a lexicon term.
MIN_SUPPORT = 8.0
MIN_WEIGHT = 2.5

# Each toxic example contributes at most this many top-ranked words. This excludes terms that merely co-occur with
# toxic ones, such as the rare words of a toxic text with many near-duplicates.
_MAX_REPORTED_WORDS = 3

_PORTION_BYTES = 1 << 20


def _extract_word_lists(tokens: pa.ListArray) -> pa.ListArray:
    """Extract lowercase letter sequences from each text's `restored_words` as dictionary-encoded lists."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(tokens.values.dictionary), r"[^\pL\pM ]+", " "
    )
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(letters))
    words = parts.values.dictionary_encode()
    offsets = parts.offsets.to_numpy()
    indices = tokens.values.indices.to_numpy()
    counts = np.diff(offsets)[indices]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts)[tokens.offsets],
        words.take(ranges(offsets[indices], counts)),
    )


def score_passage_evidence(
    tokens: pa.ListArray, lexicon: Mapping[str, float]
) -> np.ndarray:
    """Return each text's maximum weight sum over `PASSAGE_WORDS` words, using each word's highest-weighted term."""
    word_lists = _extract_word_lists(tokens)
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy()
    vocabulary = words.dictionary.cast(pa.string())
    terms = pa.array(list(lexicon), pa.string())
    term_weights = np.array([*lexicon.values(), 0.0])
    forms = [pc.utf8_slice_codeunits(vocabulary, 0, length) for length in STEM_LENGTHS]
    forms.append(pc.binary_join_element_wise(vocabulary, WORD_END, ""))
    word_weights = np.max(
        [term_weights[pc.index_in(form, terms).fill_null(-1)] for form in forms], axis=0
    )[words.indices]
    hits = np.flatnonzero(word_weights)
    text_indices = np.searchsorted(offsets, hits, side="right") - 1
    cumulative = np.concatenate(([0], np.cumsum(np.rint(word_weights[hits] * 1000))))
    window_sums = (
        cumulative[
            np.searchsorted(
                hits, np.minimum(hits + PASSAGE_WORDS, offsets[text_indices + 1])
            )
        ]
        - cumulative[:-1]
    )
    evidence = np.zeros(len(tokens))
    np.maximum.at(evidence, text_indices, window_sums / 1000)
    return evidence


@dataclass(frozen=True)
class ToxicityModel:
    """The model returned by `fit_toxicity`. Also accepts a custom lexicon with log-odds weights."""

    restorer: Restorer
    lexicon: Mapping[str, float]
    intercept: float = -4.0
    slope: float = 1.0

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        evidence = score_passage_evidence(
            self.restorer.restored_words(texts), self.lexicon
        )
        return pa.array(_sigmoid(self.intercept + self.slope * evidence))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def deobfuscate_text(restorer: Restorer, text: Column) -> Column:
    """Restore obfuscated words in the text. Null becomes an empty string."""
    return apply_text_udf(
        lambda texts: restorer.restore(texts).cast(pa.string()),
        "string",
        sanitize_text(text),
        _PORTION_BYTES,
    )


def _explode_distinct_words() -> Column:
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        word_lists = _extract_word_lists(split_words(texts))
        words = word_lists.values
        pairs = np.sort(
            pc.list_parent_indices(word_lists).to_numpy() << 32
            | words.indices.to_numpy()
        )
        pairs = pairs[run_offsets(pairs)[:-1]]
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, words.dictionary.cast(pa.string()).take(pairs & 0xFFFFFFFF)
        )

    return explode(
        apply_text_udf(
            extract_distinct_words, "array<string>", col("text"), _PORTION_BYTES
        )
    ).alias("word")


def _learn_lexicon(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Learn weights for terms that are overrepresented in toxic examples and rank near the top in at least one."""
    toxic, clean = col("toxic"), col("clean")
    occurrences = examples.select("label", _explode_distinct_words()).where(
        "word != ''"
    )
    word_counts = stage(
        occurrences.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
        )
    )
    total_toxic, total_clean = word_counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not total_toxic or not total_clean:
        return {}
    stems = (substring("word", 1, length) for length in STEM_LENGTHS)
    valid_stems = F.filter(
        array(*stems), lambda stem, index: F.length(stem) == index + STEM_LENGTHS.start
    )
    word_terms = word_counts.withColumn(
        "term", explode(array_append(valid_stems, concat("word", lit(WORD_END))))
    )

    def log_likelihood_term(count: Column, total: int) -> Column:
        return when(
            count > 0,
            count * log(count / (toxic + clean) * (total_toxic + total_clean) / total),
        ).otherwise(0)

    terms = stage(
        word_terms.groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .select(
            "term",
            (
                log_likelihood_term(toxic, total_toxic)
                + log_likelihood_term(clean, total_clean)
            ).alias("support"),
            log((toxic + 0.5) / (clean + 0.5) * (total_clean / total_toxic)).alias(
                "weight"
            ),
        )
        .where((col("support") >= MIN_SUPPORT) & (col("weight") >= MIN_WEIGHT))
    )
    # Break support ties by length: the longest term is the most specific, and a whole word outranks its own stems.
    candidates = word_terms.where(toxic > 0).select("word", "term").join(terms, "term")
    best_terms = stage(
        last_per_key(candidates, ["word"], ["support", F.length("term")])
    )
    rank_window = Window.partitionBy("example").orderBy(desc("support"), "word")
    top_words = (
        examples.where("label = 1")
        .select("example", _explode_distinct_words())
        .join(best_terms, "word")
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "best": first("support").over(rank_window),
            }
        )
        .where(
            (col("place") <= _MAX_REPORTED_WORDS) & (col("support") >= col("best") / 10)
        )
    )
    selected = (
        top_words.select("term", "weight", "support")
        .distinct()
        .orderBy(desc("support"), "term")
        .limit(max_terms)
    )
    return {term: weight for term, weight, _ in selected.collect()}


def _calibrate(
    examples: DataFrame, lexicon: Mapping[str, float]
) -> tuple[float, float]:
    """Fit a ridge logistic regression of the labels on binned evidence and return its intercept and slope."""

    def compute_evidence(texts: pa.Array) -> pa.Array:
        return pa.array(score_passage_evidence(split_words(texts), lexicon))

    evidence = apply_text_udf(compute_evidence, "double", col("text"), _PORTION_BYTES)
    binned = examples.select(
        F.round(least(evidence, lit(100)), 1).alias("evidence"), "label"
    )
    histogram = sorted(binned.groupBy("evidence", "label").count().collect())
    bins, labels, counts = np.array(histogram, float).reshape(-1, 3).T
    features = np.stack((np.ones_like(bins), bins), axis=1)
    prior = np.array([-4.0, 1.0])
    weights = prior
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probabilities - labels)) + weights - prior
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, 4 * np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all documents and the scorer on at most `max_examples` labelled documents.

    `labels` has `doc_id` and `label` (1 for toxic); see `sample_labelled_examples`. Examples are deduplicated. The
    lexicon has at most `max_terms` terms. If either class is missing, it is empty and all texts get the same score.
    """
    restorer = fit_restorer(docs)
    deduplicated = (
        sample_labelled_examples(docs, labels, max_examples)
        .select("label", "text")
        .distinct()
    )
    restored = deobfuscate_text(restorer, col("text"))
    with short_lived_scratch(docs.sparkSession):
        examples = stage(
            deduplicated.select(
                xxhash64("text").alias("example"), "label", restored.alias("text")
            )
        )
        lexicon = _learn_lexicon(examples, max_terms)
        return ToxicityModel(restorer, lexicon, *_calibrate(examples, lexicon))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return the probability that the text is toxic. Null and empty texts are scored as having zero evidence."""
    return apply_text_udf(model.scores, "double", sanitize_text(text), _PORTION_BYTES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Scores depend only on the text, not the id."""
    return docs.where(toxicity_score(model, col("text")) < threshold)
