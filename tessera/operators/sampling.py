"""Reproducible, exactly sized splits, samples and mini-batch assignments.

Membership depends only on a seed and the rows' keys: rows are ordered by a seeded 64-bit hash
of the key (ties by the key itself) and cut by exact rank, so the result does not depend on how
the input is partitioned. Splits and samples look for the hash at the cut and then filter, so whole
rows are neither sorted nor shuffled; folds and batches need every row's rank.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import global_rank
from tessera.session import stored


def seeded_hash(seed: int, key_cols: Sequence[str], salt: Column | None = None) -> Column:
    """A 64-bit hash of ``(seed, [salt,] key...)``: the shuffle order of rows."""
    parts = [F.lit(int(seed))] + ([salt] if salt is not None else []) + [F.col(c) for c in key_cols]
    return F.xxhash64(*parts)


def _last_chosen(df: DataFrame, key_cols: Sequence[str], seed: int, quotas: Callable[[DataFrame], DataFrame],
                 class_col: str | None = None) -> DataFrame:
    """``(_class, _last)``: hash and keys of the last row that fills each class's quota in hash order.

    ``quotas`` turns a table ``(_class, _n)`` of class sizes into ``(_class, _quota)``. Only keys are
    written, and none are sorted: two histograms of 2^16 parts each narrow the place of the cut to one in
    2^32 hashes, and just the rows left there are ordered. Keys must be unique.
    """
    group = F.lit(0) if class_col is None else F.col(class_col)
    keys = stored(df.select(group.alias("_class"), _place(seed, key_cols).alias("_place")), "split-keys")
    sizes = keys.groupBy("_class").agg(F.count(F.lit(1)).alias("_n"))
    cut = stored(quotas(sizes).select(F.col("_class").alias("_of"), F.col("_quota").cast("long").alias("_left")), "quotas")
    rows = keys.join(cut, F.col("_class").eqNullSafe(F.col("_of"))).drop("_of")
    for bits in (48, 32):
        part = F.shiftright(F.col("_place._h"), bits)
        counts = rows.groupBy("_class", "_left", part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy("_class").orderBy("_part"))
        cut = stored(counts.withColumn("_upto", upto).filter(
            (F.col("_upto") >= F.col("_left")) & (F.col("_upto") - F.col("_n") < F.col("_left"))).select(
            F.col("_class").alias("_of"), "_part", (F.col("_left") - F.col("_upto") + F.col("_n")).alias("_left")), "cuts")
        rows = rows.drop("_left").join(cut, F.col("_class").eqNullSafe(F.col("_of")) & (part == F.col("_part"))).drop(
            "_of", "_part")
    rank = F.row_number().over(Window.partitionBy("_class").orderBy("_place"))
    return stored(rows.withColumn("_r", rank).filter(F.col("_r") == F.col("_left")).select(
        "_class", F.col("_place").alias("_last")), "last-chosen")


def _place(seed: int, key_cols: Sequence[str]) -> Column:
    """A row's place in the shuffle order: its seeded hash, then its keys."""
    return F.struct(seeded_hash(seed, key_cols).alias("_h"), *[F.col(c).alias(f"_k{i}") for i, c in enumerate(key_cols)])


def _among_first(df: DataFrame, k: Callable[[int], int], key_cols: Sequence[str], seed: int) -> Column:
    """Whether a row is among the first ``k(n)`` of all ``n`` rows in hash order; one row reaches the driver."""
    def quota(sizes: DataFrame) -> DataFrame:
        n = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
        return sizes.withColumn("_quota", F.lit(k(n)))

    last = _last_chosen(df, key_cols, seed, quota)
    row = last.first()
    if row is None:
        return F.lit(False)
    place = last.schema["_last"].dataType
    return _place(seed, key_cols) <= F.struct(*[F.lit(row["_last"][f.name]).cast(f.dataType).alias(f.name) for f in place])


def _split_classes(df: DataFrame, class_col: str, key_cols: Sequence[str], seed: int, split_col: str,
                   quotas: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Mark the rows that fill their class's quota 'test'. The cuts are a stored table of one row per class."""
    last = _last_chosen(df, key_cols, seed, quotas, class_col)
    joined = df.join(last, F.col(class_col).eqNullSafe(F.col("_class")), "left")
    return joined.withColumn(split_col, F.when(_place(seed, key_cols) <= F.col("_last"), "test").otherwise("train")
                             ).drop("_class", "_last")


def random_split(df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2,
                 seed: int = 42, split_col: str = "split") -> DataFrame:
    """Mark exactly ``floor(test_fraction * n)`` rows 'test' and the rest 'train'."""
    chosen = _among_first(df, lambda n: int(n * test_fraction + 1e-9), key_cols, seed)
    return df.withColumn(split_col, F.when(chosen, "test").otherwise("train"))


def stratified_split(df: DataFrame, class_col: str, key_cols: Sequence[str],
                     test_fraction: float = 0.2, seed: int = 42, split_col: str = "split") -> DataFrame:
    """Mark exactly ``floor(test_fraction * n_c)`` rows of each class ``c`` as 'test'."""
    return _split_classes(df, class_col, key_cols, seed, split_col, lambda sizes: sizes.withColumn(
        "_quota", F.floor(F.col("_n") * F.lit(test_fraction) + F.lit(1e-9))))


def proportional_split(df: DataFrame, class_col: str, key_cols: Sequence[str], parts: int,
                       seed: int = 42, split_col: str = "split") -> DataFrame:
    """Mark ``n / parts`` rows, rounded up, 'test'; every class gives that share of its rows, rounded up or down.

    The classes with the largest remainders give the rows that rounding down leaves over, equal
    remainders by class.
    """
    rest = F.col("_n") % parts
    place = F.row_number().over(Window.orderBy(rest.desc(), F.col("_class")))
    left_over = F.ceil(F.sum(rest).over(Window.partitionBy()) / F.lit(parts))
    return _split_classes(df, class_col, key_cols, seed, split_col, lambda sizes: sizes.withColumn(
        "_quota", F.floor(F.col("_n") / F.lit(parts)) + (place <= left_over).cast("long")))


def class_folds(df: DataFrame, class_col: str, key_cols: Sequence[str], folds: int, seed: int = 42,
                fold_col: str = "fold") -> DataFrame:
    """Deal the rows of every class into folds ``1 .. folds`` whose sizes differ by at most one."""
    ordered = global_rank(df.withColumn("_h", seeded_hash(seed, key_cols)), ["_h", *key_cols], [class_col], rank_col="_r")
    return ordered.withColumn(fold_col, ((F.col("_r") - 1) % folds + 1).cast("int")).drop("_h", "_r")


def sample_exact(df: DataFrame, k: int, key_cols: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``k`` distinct rows without replacement; an error when ``k`` exceeds the rows."""
    def checked(n: int) -> int:
        if k > n:
            raise ValueError(f"cannot sample k={k} rows without replacement from n={n} rows")
        return k

    return df.filter(_among_first(df, checked, key_cols, seed))


def assign_batches(df: DataFrame, key_cols: Sequence[str], batch_size: int, epochs: Sequence[int],
                   seed: int = 42) -> DataFrame:
    """One row per input row and epoch with ``batch = (rank - 1) div batch_size``.

    Each epoch reshuffles with its own hash; every batch is full except a short last one.
    """
    per_epoch = df.withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    hashed = per_epoch.withColumn("_h", seeded_hash(seed, key_cols, F.col("epoch")))
    ordered = global_rank(hashed, ["_h", *key_cols], ["epoch"], rank_col="_r")
    return ordered.withColumn("batch", ((F.col("_r") - 1) / F.lit(batch_size)).cast("long").cast("int")
                              ).drop("_h", "_r")
