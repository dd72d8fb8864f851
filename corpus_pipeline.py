"""Pipeline that turns raw documents into token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. Every stage except the last preserves the input schema.

    spark-submit corpus_pipeline.py --input-dir tables --output-dir results
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescout.llm import corpus, jobs
from zonescout.llm.jaccard import JaccardJoin
from zonescout.llm.mixing import Mixture
from zonescout.operators.skew import spread_if_few_files
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    training_docs, labels = (
        corpus.read(spark, sf_dir, name) for name in ("documents", "labels")
    )
    score = jobs.quality_classifier(training_docs, labels).score("text")
    return spread_if_few_files(docs).filter(score >= jobs.PREDICTION_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by shingle similarity, keeping the smallest id in each connected component."""
    return JaccardJoin().deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for changed documents. No rows are dropped."""
    masked_text = jobs.fit_secret_scanner(docs).masked("text").alias("text")
    masked_df = spread_if_few_files(docs).select(
        F.struct("*").alias("row"), masked_text
    )
    masked_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.coalesce(masked_length, "row.n_chars"))
    return masked_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words."""
    return Mixture().apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and digests for round-trip auditing."""
    return jobs.tokenize_documents(spread_if_few_files(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Publish the result as training_tokens."
    )
    parser.add_argument(
        "--input-dir", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder to publish the result in"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    tokens = run(spark, args.input_dir)
    OutputFolder(spark, args.output_dir)["training_tokens"].publish(tokens)


if __name__ == "__main__":
    main()
