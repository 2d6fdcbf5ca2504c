"""Exact duplicate groups of documents, combined in stages that no large group of copies can skew.

Copies are first merged inside each input partition, then among the partitions that share a salt,
and last among the salts' winners; every stage compares digest and full text, so texts with equal
digests stay apart. The winners are then looked up for all documents by digest. Groups that hold
more than a thousandth of all rows (fewer than a thousand can) are looked up without moving rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    # In a text of single-byte characters, lower() changes the same letters, and is much faster.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                 digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256)) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, digest``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. The row
    with the largest id of a group is kept. When rows repeat that id, one of them is kept; a null
    id is kept only in a group without other ids.
    """
    rows = docs.select(F.col(id_col).alias("id"), fold_ascii(F.col(text_col)).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    local = rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    # The partial aggregation of the first grouping merges copies inside each input partition.
    salted = local.groupBy("digest", "salt", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    winners = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    groups = stored(winners.select("digest", "keep_id", "group_size"), "exact-groups")

    members = rows.select("id", "digest")
    clashes = groups.groupBy("digest").count().filter("count > 1")
    apart = None
    if not clashes.isEmpty():
        # Different texts share a digest: their documents are told apart by the text itself.
        clashes = stored(clashes.select("digest"), "exact-clashes")
        apart = rows.join(clashes, "digest", "left_semi").join(winners, ["digest", "text"]).select(
            "id", "digest", "keep_id", "group_size", F.xxhash64("text").alias("variant"))
        members, groups = (t.join(clashes, "digest", "left_anti") for t in (members, groups))

    members = stored(members, "exact-members")
    many = F.lit(members.count() // 1000)
    large = F.broadcast(groups.filter(F.col("group_size") > many))
    found = members.join(large, "digest").unionByName(
        members.join(large, "digest", "left_anti").join(groups.filter(F.col("group_size") <= many), "digest"))
    found = found.withColumn("variant", F.lit(0).cast("long"))
    if apart is not None:
        found = found.unionByName(apart)
    is_winner = F.col("id").eqNullSafe(F.col("keep_id"))
    # Rows that repeat the winning id share its place; all other rows are numbered apart from it.
    repeat = Window.partitionBy("digest", "variant", "id").orderBy("id")
    return found.withColumn("kept", is_winner & (F.row_number().over(repeat) == 1)).select(
        F.col("id").alias(id_col), "keep_id", F.col("group_size").cast("long"), "kept", "digest")
