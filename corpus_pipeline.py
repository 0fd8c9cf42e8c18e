"""From raw documents to token ids for training, in five stages.

Toxic documents go, one document of each near-duplicate group stays, personal
data is replaced by placeholders, languages are brought to their target weights
by repeating documents, and the texts are encoded. Each stage is written as
Parquet under the shared checkpoint folder before the next one reads it.

Every stage takes (spark, documents, folder of tables) and keeps the columns of
the documents, whatever their names; the last one returns token ids. Null and
empty texts pass all stages and have no tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.llm import byte_bpe, mixing, near_texts, personal_data, queries, toxicity
from logis.llm.graph import written
from logis.session import ship_package
from logis.sources.landed import landed


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity of one half or more."""
    labels = landed(spark, sf_dir, "labels").select("doc_id", "toxic")
    lexicon = toxicity.fit_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.filter(toxicity.toxicity_of(F.col("text"), lexicon) < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, on five-word shingles at 0.8.

    Rows that share an id stay or go together.
    """
    grouped = near_texts.near_duplicates(docs.select("doc_id", "text"))
    copies, _ = written(grouped.filter("doc_id != component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders and bring the lengths up to date."""
    ship_package(spark)
    clean = docs.withColumn("text", personal_data.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until the languages have their target weights; none is dropped."""
    domains = queries.learned_languages(docs, landed(spark, sf_dir, "labels"))
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    weighed, _ = written(mixing.with_posteriors(rows, domains).drop("text"), "weighed")
    rate = mixing.fit_rates(weighed, domains, queries.LANGUAGE_WEIGHTS, keep_all=True)
    copied = mixing.with_copies(weighed, rate, keep_all=True)
    return copied.select("row", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the number of bytes that they decode to.

    The ids are written before they are decoded, so that an executor never holds
    the Python workers of both steps at once.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded, _ = written(byte_bpe.encode_texts(docs, ranks), "encoded", "zstd")
    return byte_bpe.decode_texts(encoded, ranks).select("doc_id", "n_tokens", "ids", F.length("decoded").alias("n_bytes"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("mixing", mixed_languages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = landed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = written(stage(spark, docs, sf_dir), name)
    return docs
