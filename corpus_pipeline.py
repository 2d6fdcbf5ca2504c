"""From raw documents to packed training sequences.

Documents of poor quality go, one of each group of exact and near copies stays, sources are mixed to
target weights, and what is left is packed into token sequences. Every stage reads all that the one
before it kept, from a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.exact_dedup import exact_groups
from tessera.llm.mixing import mix_sources
from tessera.llm.near_dedup import BROADCAST_ROWS, near_duplicate_groups
from tessera.llm.packing import pack_pieces, token_pieces
from tessera.llm.quality import score_quality
from tessera.llm.queries import END_ID, GOOD_QUALITY, SEQUENCE_TOKENS, tokenizer_file
from tessera.operators.ranking import global_rank
from tessera.session import read_table, stored

#: Names a row within a stage; documents may repeat or lack their id.
_ROW = "_document_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Number the rows of a stored table by their file and their place in it.

    Every scan gives the same numbers, however it splits the files among tasks.
    """
    files = docs.select(F.col("_metadata.file_path").alias("_file")).distinct()
    files = stored(global_rank(files, ["_file"]).select("_file", F.col("rank").alias("_file_number")), "pipeline-files")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(_beside(files), "_file").select(
        *docs.columns, (F.shiftleft("_file_number", 33) + F.col("_place")).alias(_ROW))


def _kept(numbered: DataFrame, decisions: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``numbered`` whose decision meets the condition."""
    rows = stored(decisions.filter(condition).select(_ROW), "pipeline-kept")
    return numbered.join(_beside(rows), _ROW, "left_semi").drop(_ROW)


def _beside(rows: DataFrame) -> DataFrame:
    """Broadcast decisions that are few enough; more of them are joined by shuffling the documents."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    numbered = _numbered(docs)
    labels = read_table(spark, sf_dir, "labels")
    named = numbered.select("doc_id", _ROW).join(labels, "doc_id").select(_ROW, "quality")
    return _kept(numbered, score_quality(numbered, named, id_col=_ROW), F.col("score") >= GOOD_QUALITY)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    numbered = _numbered(docs)
    groups = exact_groups(numbered.withColumn("_key", F.struct("doc_id", _ROW)), id_col="_key")
    return _kept(numbered, groups.select(F.col(f"_key.{_ROW}").alias(_ROW), "kept"), F.col("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    numbered = _numbered(docs)
    return _kept(numbered, near_duplicate_groups(numbered, id_col=_ROW), F.col("kept"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    numbered = _numbered(docs)
    copies = stored(mix_sources(numbered, id_col=_ROW).filter("copies > 0").select(
        _ROW, F.col("copies").alias("_copies")), "pipeline-copies")
    repeated = numbered.join(_beside(copies), _ROW)
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's pieces in the training sequences."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS).withColumnRenamed(
        "id", "doc_id")


STAGES = [
    ("quality", good_quality),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
