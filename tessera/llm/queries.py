"""The operators applied to whole stored tables, one function of ``(spark, data_dir)`` per result.

Long outputs (texts, token ids) are reduced to checksums and counts here; the operators themselves
return them in full. Tokenizer files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.alignment import align_tokenizers
from tessera.llm.divergence import audit_sources
from tessera.llm.exact_dedup import exact_groups
from tessera.llm.html_text import extract_main_text
from tessera.llm.language import fit_language_model, predict_language, vocabulary_pieces
from tessera.llm.mixing import mix_sources
from tessera.llm.near_dedup import near_duplicate_groups
from tessera.llm.neighbours import nearest_vectors
from tessera.llm.packing import pack_pieces, token_pieces
from tessera.llm.quality import score_quality
from tessera.llm.repeats import remove_repeats
from tessera.llm.sharding import assign_shards
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.session import read_table, scratch_dir

#: Scores from here on count as good texts.
GOOD_QUALITY = 0.3
END_ID = 2
SEQUENCE_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_col: str, folds: int) -> F.Column:
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    labels = read_table(spark, data_dir, "labels")
    scored = score_quality(read_table(spark, data_dir, "documents"), labels.filter(_fold("doc_id", 5) != 0))
    return scored.select("doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 1,024 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID,
                          SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS).withColumnRenamed(
        "id", "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24 with nearly equal bytes, and its slot there."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(_fold("doc_id", 3) != 1),
                               vocabulary_pieces(tokenizer_file("piece_bpe_32k.model")))
    return predict_language(documents, model).select(
        "doc_id", F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return exact_groups(read_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id, by cosine."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5).select(
        F.col("query_id").cast("long").alias("query_id"), "rank", F.col("vec_id").cast("long").alias("vec_id"), "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80% alike."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4, percent=80)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files and report what the files hold."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source lies from the other sources of its language, and in which terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer align in every document."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                            tokenizer_file("piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document has."""
    return remove_repeats(read_table(spark, data_dir, "documents"), length=50).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
