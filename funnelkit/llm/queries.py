"""Runnable jobs ``job(spark, data_dir) -> DataFrame`` over the tables of a data folder.

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``. The folder of public tokenizer files comes from TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm import byte_bpe, language_id, packing, phrases, shingle_join, suffix_tree_lm, token_counts, token_files, vector_topk, warc
from funnelkit.session import new_work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file; every executor must have the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str, folds: int) -> Column:
    """Whether a document is kept from learning: CRC-32 of its id as text leaves 2."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 2, F.lit(False))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token count and digests of ids and of decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read(spark, data_dir, "documents"), ranks), ranks)
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 2048 tokens."""
    counted = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle-set size and near-duplicate component of every document."""
    return shingle_join.near_duplicates(read(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into web archives, read them back and report each capture."""
    folder = f"{new_work_dir(spark, 'archives')}/warc"
    warc.write_archives(read(spark, data_dir, "pages"), folder)
    records = warc.measure_payloads(warc.read_archives(spark, folder))
    return warc.describe_captures(warc.assemble_captures(records)).withColumnRenamed("capture_id", "page_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    prototypes = language_id.learn_languages(docs.where(~held_out("doc_id", 4)))
    return language_id.identify_languages(docs, prototypes).select("doc_id", held_out("doc_id", 4).alias("held_out"), "lang_pred", "score")


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return vector_topk.top_products(read(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model and unigram scores of every document, learned from six sevenths of them."""
    return suffix_tree_lm.score_texts(read(spark, data_dir, "documents"), held_out("doc_id", 7))


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document as ORC files, read them back and report each document."""
    folder = f"{new_work_dir(spark, 'token-files')}/orc"
    token_files.write_token_files(read(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.tiktoken"))
    return token_files.checksum_ids(token_files.read_token_files(spark, folder))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand most closely tied phrases of every language."""
    return phrases.mine_phrases(read(spark, data_dir, "documents"))
