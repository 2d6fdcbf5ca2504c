"""Mix the sources of a corpus to target weights by systematic sampling of whole documents.

Each source gets a share of the mix by its weight, limited to a number of passes over its own
words; what a limited source leaves over goes to the others by weight. All documents of a source
are then expected to appear equally often: their expected copies are summed along an order by size,
one random offset is added, and a document is emitted once for every whole number its sum crosses.
Neighbours in the order are nearly equal in size, so the words taken stay within about one
document of the target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_rank
from tessera.session import stored

#: A word is a run of characters other than space and the control characters 0x09-0x0D.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: float) -> DataFrame:
    """Add ``target`` words to one row per source (``source, source_size``).

    ``weights`` repeat over the sources in code-point order, null last. The targets sum to
    ``share`` times all words unless every source reaches ``passes`` times its own size.
    """
    ranked = global_rank(sizes.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * passes).alias("most")), "mix-sources")
    words = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, limited = 0.0, -1
    while True:
        # Words per unit of weight, once the sources that this level would overfill are limited.
        above = F.col("weight") * level > F.col("most")
        now, taken, weight_left = ranked.agg(
            F.count_if(above), F.sum(F.when(above, F.col("most")).otherwise(0.0)),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight")))).first()
        if now == limited or not weight_left:
            break
        limited, level = now, (words * share - taken) / weight_left
    target = F.least(F.col("weight") * level, F.col("most")) if weight_left else F.col("most")
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, passes: float = 2.0,
                seed: int = 17) -> DataFrame:
    """One row per document: ``id_col, size, source_size, target, copies, taken``.

    ``size`` counts words (null text: 0), ``copies`` says how often the mix holds the document and
    ``taken`` is the product. No document appears more than ``passes`` times, rounded up. The same
    seed gives the same mix. A null source is a source; an empty table gives an empty mix.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, passes)
    targets = stored(targets.withColumnRenamed("source", "named"), "mix-targets")
    ordered = global_rank(sized.withColumn("tie", F.xxhash64("id", F.lit(seed))), ["size", "tie", "id"], ["source"])
    offset = random.Random(seed).random()
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    up_to = lambda place: F.floor(place * F.col("expected") + offset)
    return (ordered.join(targets, F.col("source").eqNullSafe(F.col("named")))
            .withColumn("expected", expected)
            .withColumn("copies", (up_to(F.col("rank")) - up_to(F.col("rank") - 1)).cast("long"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
