"""Each operator applied to its whole table, as functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logis.llm import byte_bpe, contamination, mixing, near_texts, near_vectors, page_text, personal_data, recurrent_lm, repetition, toxicity
from logis.llm.graph import written
from logis.sources.landed import landed


def fold_of(id_col: str, folds: int) -> Column:
    """A stable fold number of a row, from the CRC-32 of its id's text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of personal data of every document.

    `spans` lists all kinds as kind:start:end; `base_sha256` is the digest of
    the same list over e-mail addresses, IP addresses, cards and phones.
    """
    found = personal_data.personal_data(landed(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("email"), count("ip"), count("card"), count("phone"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    documents, labels = landed(spark, root, "documents"), landed(spark, root, "labels")
    learned = labels.filter(fold_of("doc_id", 5) != 0).select("doc_id", "toxic")
    lexicon = toxicity.fit_lexicon(documents.select("doc_id", "text").join(learned, "doc_id"))
    return toxicity.toxicity(documents, lexicon).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept.

    A document fails outright with under ten words, or when over a fifth of
    its words lie in repeated five-word windows.
    """
    measured = repetition.repetition_quality(landed(spark, root, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"), "n_covered", "longest_repeat",
    )


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles at 0.8; the smallest id is kept."""
    grouped = near_texts.near_duplicates(landed(spark, root, "documents"), width=2)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings of one label at a cosine of 0.93; the smallest id is kept."""
    grouped = near_vectors.near_duplicate_vectors(landed(spark, root, "embeddings"))
    return grouped.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return page_text.page_texts(landed(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def byte_bpe_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the bytes they decode to.

    `tokenizers` is the folder of vocabulary files, TOKENIZER_DIR by default.
    The ids are written before they are decoded, so that an executor never holds
    the Python workers of both steps at once.
    """
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded, _ = written(byte_bpe.encode_texts(landed(spark, root, "documents"), ranks), "encoded", "zstd")
    decoded = byte_bpe.decode_texts(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


#: Token shares of the languages in a mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.55, "fr": 0.16, "de": 0.16, "es": 0.13}


def learned_languages(documents: DataFrame, labels: DataFrame) -> mixing.Domains:
    """Languages as domains, learned from documents labelled good and not toxic."""
    good = labels.filter("quality = 1 and toxic = 0").select("doc_id")
    return mixing.learn_domains(documents.select("doc_id", "text", "lang").join(good, "doc_id"), "text", "lang")


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """The rate and copies of every document in a corpus mixed to the language weights."""
    documents = landed(spark, root, "documents")
    domains = learned_languages(documents, landed(spark, root, "labels"))
    weighed, _ = written(mixing.with_posteriors(documents.select("doc_id", "source", "text"), domains).drop("text"), "weighed")
    rate = mixing.fit_rates(weighed, domains, LANGUAGE_WEIGHTS)
    named = F.map_from_arrays(F.array(*map(F.lit, domains.names)).cast("array<string>"), "posterior")
    return mixing.with_copies(weighed, rate).select("doc_id", "source", "n_tokens", named.alias("posterior"), "rate", "copies")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document, learned from all outside fold 2 of 7."""
    documents = landed(spark, root, "documents")
    held_out = fold_of("doc_id", 7) == 2
    scored = recurrent_lm.score_texts(documents, documents.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of benchmark items, and a digest of those items."""
    found = contamination.benchmark_passages(landed(spark, root, "documents"), landed(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
