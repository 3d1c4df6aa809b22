"""From raw documents to packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory, which also contains the labels and
the benchmark. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from spendloom.llm.decontamination import drop_contaminated
from spendloom.llm.jaccard import drop_near_duplicates
from spendloom.llm.pseudonyms import with_pseudonyms
from spendloom.llm.queries import pack_with_checksums, get_pseudonym_secret, read_labels
from spendloom.llm.tables import read_corpus_table
from spendloom.llm.toxicity import drop_toxic, fit_toxicity
from spendloom.primitives.scratch import (
    clean_up_scratch,
    allocate_scratch_folder,
    short_lived_scratch,
    stage,
)
from spendloom.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled corpus and drop the documents it flags. Null and empty texts are kept."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_labels(spark, sf_dir, "toxic"),
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Null and blank texts are never treated as duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute `n_chars` for non-null texts. No rows are dropped."""
    pseudonymized_df = with_pseudonyms(docs, get_pseudonym_secret(spark))
    return pseudonymized_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, one row per segment with its token ids. A null text yields a single EOS token."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is written to shared storage and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        staging_dir = allocate_scratch_folder(spark, stage_name)
        with short_lived_scratch(spark):
            docs = stage(stage_fn(spark, docs, sf_dir), staging_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder that holds the documents, the labels and the benchmark",
    )
    parser.add_argument(
        "output_dir", help="a new folder for the pieces of the packed sequences"
    )
    args, spark = parser.parse_args(), build_session()
    try:
        run(spark, args.data_dir).write.parquet(args.output_dir)
    finally:
        clean_up_scratch(spark)


if __name__ == "__main__":
    main()
