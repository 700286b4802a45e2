"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before kept. All but the last return the columns
of the documents table; the last returns where every piece of text lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import common, decontamination, lines, packing, quality, similar
from quarry.sources.tables import read_table

LEAST_QUALITY = 0.7


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores 0.7 or more."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, *model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each group of near-identical lines once, and drop documents that lose all their text so."""
    kept = lines.deduplicate_lines(docs, extra_columns=True)
    return (kept.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
                .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns))


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word n-grams."""
    groups = similar.similar_documents(docs, words=5, percent=80)
    repeats = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.judge(decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark")))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 1,024 tokens."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_similar_documents),
    ("benchmark decontamination", drop_benchmark_documents),
    ("best-fit packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stored before the next begins."""
    docs = common.documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = common.stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
