"""Build packed training sequences from raw documents: language filtering, deduplication, redaction, mixing, packing.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR TARGET``, where ``DATA_DIR`` contains ``documents.parquet``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.llm.language import LanguageModel, filter_by_language
from faultsmith.llm.mixing import mix_documents
from faultsmith.llm.near_duplicates import drop_near_duplicates
from faultsmith.llm.queries import packing_manifest
from faultsmith.llm.secrets import redact_secrets
from faultsmith.parallelism import repartition_small_scan
from faultsmith.session import get_session
from faultsmith.sources.staging import scratch_tables, staged
from faultsmith.sources.tables import load_table, write_parquet


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the documents' tags and drop documents it cannot classify confidently."""
    docs = repartition_small_scan(docs)
    return filter_by_language(docs, LanguageModel.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each document and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice produces two identical rows."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row to a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage to read."""
    docs = load_table(spark, sf_dir, "documents")
    *upstream_transforms, final_transform = (transform for _, transform in STAGES)
    with scratch_tables(spark) as stage:
        for transform in upstream_transforms:
            docs = stage(transform(spark, docs, sf_dir))
        return staged(final_transform(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("target")
    arguments = parser.parse_args()
    write_parquet(
        run(get_session("corpus-pipeline"), arguments.data_dir), arguments.target
    )
