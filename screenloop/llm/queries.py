"""Ready-to-run corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenloop.llm import (
    boilerplate,
    bpe,
    decontamination,
    lexical_search,
    main_text,
    near_duplicates,
    quality_model,
    quality_rules,
    repeated_spans,
    shards,
    toxicity,
    web_archive,
)
from screenloop.llm.staging import fresh_folder, written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The default vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    return bpe.with_digests(bpe.round_trip(_table(spark, folder, "documents"), vocabulary_path()))


def rule_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.apply_quality_rules(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their words that repeat benchmark passages, and the items concerned."""
    found = decontamination.find_benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = decontamination.n_hit()
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _fold(parts: int) -> Column:
    """Fixed part of the documents that a row belongs to, from its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the labels is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(_fold(5) != 0))
    return _judged(toxicity.score_toxicity(docs, model), _fold(5) == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document. A third of the labels is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_model.fit_quality_model(docs, labels.filter(_fold(3) != 1))
    return _judged(quality_model.score_quality(docs, model), _fold(3) == 1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to shards, none above its byte limit, and what the shards hold."""
    docs = _table(spark, folder, "documents")
    path = fresh_folder(docs, "shards")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    shards.write_shards(shards.assign_shards(docs, place=place), path)
    return shards.shard_contents(shards.read_shards(spark, path, docs.schema))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one to keep of each."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left without it."""
    return repeated_spans.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC packages and read back: one row per record."""
    packages = web_archive.write_packages(_table(spark, folder, "pages"))
    return web_archive.read_records(web_archive.read_index(packages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that stand on many sites."""
    return boilerplate.remove_boilerplate(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    tree = main_text.fit_block_tree(main_text.labelled_blocks(spark))
    texts = main_text.extract_main_text(_table(spark, folder, "pages"), tree, carried=["url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = _table(spark, folder, "documents")
    index = written(lexical_search.build_index(docs), "search-index")
    found = lexical_search.search(docs, index, _table(spark, folder, "benchmark"))
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
