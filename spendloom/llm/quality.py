"""A language-agnostic quality classifier that operates on the raw bytes of whole documents, without a tokenizer."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from spendloom.llm.arrays import apply_text_udf
from spendloom.llm.byte_network import ByteNetwork, train_network
from spendloom.llm.tables import sample_labelled_examples, sanitize_text

THRESHOLD = 0.7


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    excerpt_chars: int = 4096,
    steps: int = 1200,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on at most `max_examples` labelled documents, sampling an `excerpt_chars` excerpt from each.

    `labels` has `doc_id` and `label`, where 1 means high quality; see `sample_labelled_examples`. Both classes are
    weighted equally, and the result is independent of row order. With no examples, every text scores 0.5.
    """
    row_hash = xxhash64("doc_id", "text")
    start = pmod(row_hash, greatest(length("text") - excerpt_chars, lit(0)) + 1).cast(
        "int"
    )
    excerpts = sample_labelled_examples(docs, labels, max_examples).select(
        row_hash.alias("draw"),
        "label",
        substring("text", start + 1, excerpt_chars).alias("text"),
    )
    examples = excerpts.orderBy("draw").limit(max_examples).toArrow()
    return train_network(
        examples["text"].combine_chunks(), np.asarray(examples["label"]), steps, seed
    )


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Return the probability that the whole text is high quality. Null or empty text is scored as one padding chunk."""
    return apply_text_udf(network.probabilities, "double", sanitize_text(text))
