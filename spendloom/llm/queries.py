"""Queries that run the corpus operators on the tables in a data directory, with default settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spendloom.llm import quality, toxicity
from spendloom.llm.decontamination import build_contamination_report
from spendloom.llm.jaccard import find_near_duplicate_groups
from spendloom.llm.licenses import scan_licenses
from spendloom.llm.packing import pack_documents
from spendloom.llm.pseudonyms import pseudonymize
from spendloom.llm.tables import read_corpus_table
from spendloom.llm.token_files import read_token_files, write_token_files
from spendloom.llm.tokenizing import tokenizer_path
from spendloom.primitives.scratch import allocate_scratch_folder

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.spendloom.pseudonym.secret"


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization key.

    If none is set, fall back to a public trial key, which lets anyone reverse the pseudonyms.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so pseudonyms are made with the public trial key",
            SECRET_CONFIG_KEY,
        )
    return secret or "public trial key"


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE tokens and add a CRC-32 of each piece's token ids."""
    pieces = pack_documents(
        docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=1
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = pack_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read each document back. Without `output_dir`, the files are temporary."""
    output_dir = output_dir or allocate_scratch_folder(spark, "tokens").path
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold out of `n_folds`. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the labels table, returning `doc_id` and `label`."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = toxicity.fit_toxicity(
        docs, read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return _predict_held_out(
        docs, held_out, toxicity.toxicity_score(model, col("text")), toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    network = quality.fit_quality(
        docs, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return _predict_held_out(
        docs, held_out, quality.quality_score(network, col("text")), quality.THRESHOLD
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms."""
    return pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks benchmark items."""
    return build_contamination_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document names or quotes, with their coverage and spans."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_matches")
