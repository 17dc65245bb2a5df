"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept, and its result is written as
Parquet before the next one reads it.  All stages but the last return
documents with all of their columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscrub.llm import exact_dedup, jaccard_join, packing, personal_data, toxicity
from clickscrub.llm.queries import SEQUENCE_TOKENS, fit_toxicity, tokenizer_dir
from clickscrub.session import work_dir
from clickscrub.sources.tables import read_table

TOXIC_SCORE = 0.5
ROW_KEY = "__row_key"
FILE = "__file"


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, as ids may be null or repeated: the number of its file and its place in there.

    Filters may have dropped rows since they were read, but joins must not have multiplied them.  Rows that do not
    come from files are stored first.
    """
    try:
        files = docs.select("_metadata.file_path").distinct().collect()
    except AnalysisException:
        path = work_dir(spark, "row_keys")
        docs.write.parquet(path)
        return _with_row_keys(spark, spark.read.parquet(path))
    numbers = spark.createDataFrame([(row.file_path, i) for i, row in enumerate(files)], f"{FILE} string, number bigint")
    placed = docs.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias("place"))
    return placed.join(F.broadcast(numbers), FILE).select(
        *docs.columns, (F.shiftleft("number", 40) + F.col("place")).alias(ROW_KEY)
    )


def _keep_one(keyed: DataFrame, groups: DataFrame, largest_id: bool) -> DataFrame:
    """The row with the largest or smallest id of each group in ``groups`` (row key, ``group``); null ids come last."""
    ids = groups.join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY)
    if largest_id:
        kept = F.max(F.struct("doc_id", ROW_KEY))
    else:
        kept = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY))
    kept_keys = ids.groupBy("group").agg(kept.alias("kept")).select(F.col("kept")[ROW_KEY].alias(ROW_KEY))
    return keyed.join(kept_keys, ROW_KEY, "left_semi").drop(ROW_KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return toxicity.keep_below(docs, model, TOXIC_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    keyed = _with_row_keys(spark, docs)
    copies = exact_dedup.find_copies(keyed, id_col=ROW_KEY)
    groups = copies.select(F.col("doc_id").alias(ROW_KEY), F.col("keep_id").alias("group"))
    return _keep_one(keyed, groups, largest_id=True).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: similarity of 0.8 or more on five-word n-grams."""
    keyed = _with_row_keys(spark, docs)
    linked = jaccard_join.link_texts(keyed, words_per_shingle=5, percent=80, id_col=ROW_KEY)
    groups = linked.select(F.col("doc_id").alias(ROW_KEY), F.col("component_id").alias("group"))
    return _keep_one(keyed, groups, largest_id=False).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.mask_texts(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack(docs, SEQUENCE_TOKENS, tokenizer_dir())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; intermediate tables go to the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
