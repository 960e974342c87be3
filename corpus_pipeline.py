"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table, which is written as Parquet and
read again before the next one starts. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buffercast.llm import fingerprints, packing, personal_data, quality_votes, repeated_text
from buffercast.llm.jobs import vocabulary
from buffercast.llm.shared import table
from buffercast.session import run_dir

# Repeated passages go from here on: about as long as 50 short words.
PASSAGE_BYTES = 240


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_votes.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return fingerprints.first_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return with_length(repeated_text.without_repeats(docs, window=PASSAGE_BYTES))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return with_length(personal_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"), with_ids=True))


def with_length(docs: DataFrame) -> DataFrame:
    """`docs` with n_chars as the changed text has it."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`; each result is kept in the run's own folder."""
    docs = table(spark, data_dir, "documents")
    folder = run_dir(spark)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
