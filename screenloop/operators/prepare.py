"""Cleaning and shaping the encounter export into training rows.

The export's flags and label arrive with NULLs and its header with spaces; training needs
0/1 flags in model order, a 0/1 label, a reproducible stratified split and, for fitting,
the rows collapsed into weighted symptom patterns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenloop.functions.exprs import count_if, ratio
from screenloop.operators.filters import feedback_since
from screenloop.schema import FLAGS, LABEL, SPLIT_SEED, TEST_SIZE


def normalize_columns(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores, keeping case."""
    renames = {c: c.replace(" ", "_") for c in df.columns if " " in c}
    return df.withColumnsRenamed(renames) if renames else df


def fill_flags(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NULL into 0 in the flags and the label; absent columns are skipped."""
    columns = list(columns) if columns is not None else [*FLAGS, LABEL]
    present = [c for c in columns if c in df.columns]
    return df.fillna(0, subset=present) if present else df


def clean_encounters(raw: DataFrame, drop_unlabelled: bool = False) -> DataFrame:
    """The training table: names normalised, NULL flags and labels read as 0, declared types.

    Every input row is kept (repeats included) unless ``drop_unlabelled`` asks to drop rows
    without a lab label instead of reading them as negative. Other values pass unchanged."""
    df = normalize_columns(raw)
    if drop_unlabelled:
        df = df.filter(F.col(LABEL).isNotNull())
    df = df.withColumns(
        {
            "lab_no": F.col("lab_no").cast("string"),
            "sex": F.col("sex").cast("string"),
            "age": F.col("age").cast("int"),
            "temperature": F.col("temperature").cast("double"),
            "Thick_Film": F.col("Thick_Film").cast("string"),
            LABEL: F.col(LABEL).cast("int"),
            **{f: F.col(f).cast("int") for f in FLAGS},
        }
    )
    return fill_flags(df)


def assemble_features(df: DataFrame, features: list[str] | None = None, output: str = "features") -> DataFrame:
    """Add the ordered feature vector; rows with an invalid (NULL) input are dropped."""
    features = list(features or FLAGS)
    cast = df.withColumns({f: F.col(f).cast("double") for f in features})
    assembler = VectorAssembler(inputCols=features, outputCol=output, handleInvalid="skip")
    out = assembler.transform(cast)
    return out.withColumns({f: F.col(f).cast(df.schema[f].dataType) for f in features})


def feature_table(training: DataFrame) -> DataFrame:
    """Training rows with the flag vector exposed as a plain array of doubles."""
    assembled = assemble_features(training)
    return assembled.select("lab_no", LABEL, vector_to_array("features").alias("features"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column of the frame as read (names as in the file, 1-based position).

    One aggregate pass over all columns, then the single result row is unpivoted."""
    names = df.columns
    counts = df.agg(*[count_if(F.col(f"`{c}`").isNull()).alias(f"_c{i}") for i, c in enumerate(names)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"_c{i}").alias("null_count"),
            )
            for i, c in enumerate(names)
        ]
    )
    return counts.select(F.inline(rows))


def class_balance(df: DataFrame, label: str = LABEL, by: list[str] | None = None) -> DataFrame:
    """Total, positive, negative and positive percentage of the label, overall or per group.

    A NULL or other label value counts in the total only."""
    aggs = [
        F.count(F.lit(1)).alias("total"),
        count_if(F.col(label) == 1).alias("positive"),
        count_if(F.col(label) == 0).alias("negative"),
    ]
    g = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return g.withColumn("positive_pct", 100.0 * ratio(F.col("positive"), F.col("total")))


def weighted_patterns(training: DataFrame, label: str = LABEL) -> DataFrame:
    """Distinct flag-and-label patterns with their row counts as ``weight``.

    Ten 0/1 flags and a 0/1 label allow at most 2,048 patterns, so the map-side partial
    aggregate shrinks any number of rows to a tiny shuffle, and fitting on the weighted
    patterns equals fitting on the rows."""
    return training.groupBy(*FLAGS, label).agg(F.count(F.lit(1)).alias("weight"))


def _quotas(hist: DataFrame, label: str, test_size: float) -> DataFrame:
    """Test quota per class: ceil(test_size x n) rows in all, shared by largest remainder so
    each class gets the floor or ceiling of its own share. Exact decimal arithmetic."""
    frac = F.lit(Decimal(str(test_size)))
    per_class = hist.groupBy(label).agg(F.sum("_n").alias("_cn"))
    share = frac * F.col("_cn")
    w_all = Window.partitionBy(F.lit(0))
    per_class = per_class.select(
        label,
        F.floor(share).cast("long").alias("_base"),
        (share - F.floor(share)).alias("_rem"),
        F.ceil(frac * F.sum("_cn").over(w_all)).cast("long").alias("_total"),
        F.sum(F.floor(share)).over(w_all).cast("long").alias("_floors"),
    )
    w_rem = Window.partitionBy(F.lit(0)).orderBy(F.col("_rem").desc(), F.col(label).asc())
    extra = (F.row_number().over(w_rem) <= F.col("_total") - F.col("_floors")) & (F.col("_rem") > 0)
    return per_class.select(label, (F.col("_base") + F.when(extra, 1).otherwise(0)).alias("_quota"))


def stratified_split(
    df: DataFrame,
    label: str = LABEL,
    test_size: float = TEST_SIZE,
    seed: int = SPLIT_SEED,
    split_col: str = "split",
    bucket_bits: int = 16,
) -> DataFrame:
    """Add ``split`` = 'train' or 'test': ceil(test_size x n) test rows, each class getting
    the floor or ceiling of its own share, chosen by a seeded hash of the row.

    No step orders the whole table. Rows are hashed into 2^bucket_bits buckets; a histogram
    of (class, bucket) counts -- at most classes x buckets rows -- fixes, per class, the
    buckets wholly in test, wholly in train, and the one boundary bucket. Only the boundary
    bucket's rows are ranked (about n / 2^bucket_bits of them). The hash covers every column,
    so the assignment does not depend on partitioning or file order; identical rows are
    interchangeable, so the output is the same multiset on every run.
    """
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols])
    tagged = df.withColumns(
        {"_h": h, "_b": F.shiftrightunsigned(h, 64 - bucket_bits).cast("int")}
    )
    hist = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    quotas = _quotas(hist, label, test_size).withColumnRenamed(label, "_ql")
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Null-safe join on the class so that NULL labels form their own class.
    plan = hist.join(quotas, F.col(label).eqNullSafe(F.col("_ql"))).drop("_ql")
    plan = plan.withColumn("_cum", F.sum("_n").over(w)).select(
        F.col(label).alias("_pl"),
        F.col("_b").alias("_pb"),
        F.when(F.col("_cum") <= F.col("_quota"), "test")
        .when(F.col("_cum") - F.col("_n") >= F.col("_quota"), "train")
        .otherwise("boundary")
        .alias("_state"),
        (F.col("_quota") - (F.col("_cum") - F.col("_n"))).alias("_need"),
    )
    # The plan has one row per (class, bucket): bounded by classes x 2^bucket_bits.
    joined = tagged.join(
        F.broadcast(plan), F.col(label).eqNullSafe(F.col("_pl")) & (F.col("_b") == F.col("_pb"))
    ).drop("_pl", "_pb")
    settled = joined.filter(F.col("_state") != "boundary").withColumn(split_col, F.col("_state"))
    edge = joined.filter(F.col("_state") == "boundary")
    order = [F.col("_h"), *[F.col(f"`{c}`").asc_nulls_first() for c in cols]]
    rank = F.row_number().over(Window.partitionBy(label, "_b").orderBy(*order))
    edge = edge.withColumn(split_col, F.when(rank <= F.col("_need"), "test").otherwise("train"))
    return settled.unionByName(edge).drop("_h", "_b", "_state", "_need")


def retraining_set(
    training: DataFrame, log: DataFrame, as_of: str, days: int = 30, label: str = LABEL, keyed: bool = False
) -> DataFrame:
    """Original cleaned encounters plus the last ``days`` days of confirmed predictions
    (result as label), all duplicates kept; ``origin`` tells the two parts apart.

    With ``keyed``, each row carries a ``row_key`` (a hash of the whole encounter, or the
    prediction id). Many rows agree in all flags; a split needs the key to deal them out."""
    encounter = F.xxhash64(*[F.col(f"`{c}`") for c in training.columns]).cast("string")
    original = training.select(
        F.lit("training").alias("origin"), *FLAGS, F.col(label).cast("int"), encounter.alias("row_key")
    )
    recent = feedback_since(log, as_of, days).select(
        F.lit("feedback").alias("origin"),
        *FLAGS,
        F.col("actual_result").cast("int").alias(label),
        F.col("prediction_id").alias("row_key"),
    )
    rows = original.unionByName(recent)
    return rows if keyed else rows.drop("row_key")
