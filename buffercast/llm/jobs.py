"""Named jobs over a data folder: each applies one operator to a whole table.

`data_dir` holds documents, embeddings and conversations as Parquet. Jobs that need a
vocabulary read it from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from buffercast.llm import (byte_bpe, fingerprints, language_model, packing, personal_data, quality_votes,
                            repeated_text, source_divergence, token_lengths, url_filter, vector_index)
from buffercast.llm.shared import table


def vocabulary(name: str) -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_index.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return byte_bpe.token_digests(table(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_lengths.length_histogram(token_lengths.encoded_lengths(
        table(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken")))


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_model.held_out_scores(table(spark, data_dir, "documents"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_votes.quality_report(table(spark, data_dir, "documents"))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_text.repeat_report(table(spark, data_dir, "documents"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprints.near_duplicate_groups(table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal_data.personal_data_report(table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing.pack(packing.token_pieces(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json")))


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_divergence.source_divergence(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_filter.url_verdicts(table(spark, data_dir, "pages"))
