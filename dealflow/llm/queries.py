"""The jobs over training data, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import kneser_ney, likelihood, mixing, packing, simhash, token_files, toxicity
from dealflow.llm.embedding_duplicates import link_vectors
from dealflow.llm.repeated_passages import without_repeats
from dealflow.llm.tables import shared_path
from dealflow.llm.vector_search import nearest_neighbours


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates: four-word shingles, four bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), width=4, radius=4)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix whose sources weigh 1, 2, 3, repeating."""
    return mixing.mix_plan(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in doc_id order and return each one's place, length and checksum as read from them."""
    path, vocabulary = shared_path(spark, "token-files"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(_table(spark, folder, "documents"), path, vocabulary, spaced=False, end_id=2)
    found = token_files.read_tokens(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.pack_sequences(_table(spark, folder, "documents"), vocabulary)
    return found.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from four fifths of them, beside a plain word-count score."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = likelihood.score_texts(_table(spark, folder, "documents"), pieces, train=~held_out).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of documents labelled as good, its language's threshold, and whether it is kept."""
    trusted = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    docs = _table(spark, folder, "documents")
    return kneser_ney.judge_quality(docs, kneser_ney.fit_quality(docs, trusted)).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    lexicon = toxicity.learn(docs, labels.where(~held_out).select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs, lexicon).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's number of near copies (cosine 0.9 or more) and the group it belongs to."""
    return link_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every one whose id is divisible by 100."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0).withColumnRenamed("id", "vec_id")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left once strings of 200 bytes that occur twice are gone, with a hash of what is left."""
    found = without_repeats(_table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
