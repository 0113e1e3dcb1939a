"""Corpus jobs over a folder of tables: documents, labels, pages, benchmark and embeddings.

Each takes (spark, folder) and reads `<folder>/<table>.parquet`. The tokenizer
files are `byte_bpe_50k.json` and, for many languages,
`byte_bpe_multi_50k.tiktoken` in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.llm import decontaminate, lengths, quality, rules, toxicity, urls, vector_codes
from meteostar.llm.bpe import Codec, encode_texts
from meteostar.llm.byte_bpe import ByteCodec, encode_bytes
from meteostar.llm.common import broadcast_if_small, in_fold, labels_of, text_key
from meteostar.llm.filter_audit import audit_filters
from meteostar.llm.jaccard import similar_groups
from meteostar.llm.language_model import score_documents
from meteostar.sources.tables import materialize, table_path

#: Scores from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.3, 0.5
#: Documents whose crc32 is 0 modulo this are held out when a classifier learns.
FOLDS = 5
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def codec(file: str | None = None) -> Codec:
    """The codec of a tokenizer file, by default the one in the folder TOKENIZER_DIR."""
    return Codec(Path(file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text())


def learning_labels(labels: DataFrame, column: str) -> DataFrame:
    """The labels that a classifier may learn from: those of documents that aren't held out."""
    return labels_of(labels, column).where(~in_fold(F.col("doc_id"), FOLDS, 0))


def scored(documents: DataFrame, score: str, predicted_from: float) -> DataFrame:
    return documents.select(
        "doc_id",
        in_fold(F.col("doc_id"), FOLDS, 0).alias("held_out"),
        score,
        (F.col(score) >= predicted_from).cast("int").alias("predicted"),
        "text_key",
    )


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted and text_key: how good each text is by what the labels call good.

    The counts of each text are written once; fitting and scoring both read
    those. Each row gives one row, whatever its id: texts of one id share its
    label, and a text without an id is scored, but not learned from.
    """
    counts = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), quality.document_counts(F.col("text")).alias("n"))
    counts = materialize(documents.sparkSession, counts, "text-counts")
    vectors = counts.select("doc_id", "text_key", quality.statistics(F.col("n"), quality.corpus_ratios(counts)).alias("x"))
    model = quality.fit(vectors.join(learning_labels(labels, "quality"), "doc_id"))
    return scored(vectors.withColumn("score", quality.quality_score(F.col("x"), model)), "score", GOOD)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted and text_key: how toxic each text is, with insults learned from the labels.

    Repeated and missing ids are treated as in `score_quality`.
    """
    documents = documents.select("doc_id", "text")
    known = broadcast_if_small(learning_labels(labels, "toxic"))
    insults, stems = toxicity.learn_insults(documents.join(known, "doc_id").select("text", "label"))
    scored_texts = toxicity.toxicity_score(F.col("text"), insults, stems)
    scores = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), scored_texts.alias("score"))
    return scored(scores, "score", TOXIC)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    return score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that benchmark items hold too, and a digest of the items' ids."""
    found = decontaminate.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return urls.filter_urls(read(spark, folder, "pages"), URL_RULES)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of each document; documents labelled as good are the trusted text."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    good = labels_of(read(spark, folder, "labels"), "quality").where("label = 1").select("doc_id", F.lit(True).alias("good"))
    marked = documents.join(broadcast_if_small(good), "doc_id", "left")
    ratios = rules.gram_ratios(marked.select("text", F.coalesce("good", F.lit(False)).alias("trusted")))
    return documents.select("doc_id", rules.judge(F.col("text"), ratios).alias("j")).select("doc_id", "j.*")


def encode_documents(documents: DataFrame) -> DataFrame:
    """Number of tokens of each document, with digests of their ids and of the text they decode to."""
    return token_digests(encode_texts(documents.select("doc_id", "text"), codec()))


def token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return encode_documents(read(spark, folder, "documents"))


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The same digests with the vocabulary for many languages, whose pieces are found without regular expressions."""
    file = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return token_digests(encode_bytes(documents, ByteCodec.from_file(file.read_text())))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as 16 code bytes, with its error, its label's error and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(read(spark, folder, "embeddings"))
    rows = vector_codes.with_label_errors(materialize(spark, codes, "vector-codes"))
    digest = hashlib.sha256(vector_codes.codebook_text(books).encode()).hexdigest()
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps of the documents."""
    documents = read(spark, folder, "documents")
    counted = documents.select(lengths.token_count(F.col("text"), codec()).alias("n_tokens"))
    return lengths.length_histogram(materialize(spark, counted.groupBy("n_tokens").count(), "token-lengths"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return similar_groups(read(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document; one in seven is held out from learning."""
    documents = read(spark, folder, "documents").select("doc_id", "text").withColumn("learn", ~in_fold(F.col("doc_id"), 7, 2))
    scores = score_documents(documents, "learn")
    return scores.select("doc_id", in_fold(F.col("doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
