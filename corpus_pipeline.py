"""The corpus pipeline: from raw documents to token ids, in five stages.

Every stage reads what the one before it wrote. All but the last return the columns of the
documents table; texts that a stage cuts also get their new length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenloop.llm import boilerplate, bpe, decontamination, near_duplicates, quality_model
from screenloop.llm.queries import vocabulary_path
from screenloop.llm.staging import written

MIN_QUALITY = 0.5
#: Documents are near duplicates if this share of their shingles agrees.
NEAR_PERCENT = 80


def _packed(docs: DataFrame) -> DataFrame:
    """What the stages read, and ``others``: all columns but the text, to be carried along.

    Documents are never looked up by doc_id, which can be missing or stand on many rows.
    """
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    return docs.select("doc_id", "text", "source", others)


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, from ``text`` and ``others``."""
    return rows.select(*("text" if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_model.fit_quality_model(docs, labels)
    scored = quality_model.score_quality(_packed(docs), model, carried=["text", "others"])
    return _unpacked(scored.filter(F.col("score") >= MIN_QUALITY), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that stand on many sites."""
    return _measured(_unpacked(boilerplate.remove_boilerplate(_packed(docs), carried=["others"]), docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that of the smallest doc_id, if any has one."""
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("place"))
    rows = written(docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc")), "rows")
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), NEAR_PERCENT)
    copies = groups.filter(~F.col("kept")).select("doc_id.place")
    return rows.select("row.place", "doc").join(copies, "place", "left_anti").select("doc.*")


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that mostly consist of them."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_hits(_packed(docs), benchmark, carried=["others"])
    return _measured(_unpacked(decontamination.remove_hits(found), docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document left: doc_id, ids and n_tokens."""
    return bpe.encode_texts(docs, vocabulary_path()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", cut_benchmarks),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
