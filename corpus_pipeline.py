"""A text corpus made ready for training, stage by stage.

``run`` applies the stages to the table ``documents`` of a folder. The result of
each stage is written as Parquet and read again as the documents of the next. All
stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.compression_quality import score_quality, train_compression_model
from tripcraft.llm.jaccard_join import near_duplicates
from tripcraft.llm.packing import pack_documents
from tripcraft.llm.suffix_dedup import remove_repeats
from tripcraft.llm.text import stored, table
from tripcraft.llm.tokens import tokenizer_file
from tripcraft.llm.toxicity import score_toxicity, train_toxicity_model


def _set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns but the text in ``others``, where no operator's own columns meet them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``_set_aside`` was given, with the text as it is now."""
    return docs.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score under 0.7, learned from the labelled ones."""
    model = train_toxicity_model(docs.select("doc_id", "text"), table(spark, sf_dir, "labels"))
    return _restored(score_toxicity(_set_aside(docs), model).where("score < 0.7"), docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.3, learned from the labelled ones."""
    model = train_compression_model(docs.select("doc_id", "text"), table(spark, sf_dir, "labels"))
    return _restored(score_quality(_set_aside(docs), model).where("score >= 0.3"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id.

    Rows are compared whatever their ids, so of a document delivered twice one row stays,
    and different texts under one id both do. Rows without id take part and come last in
    their group. Texts without words are like no other; only their repeats under one id go.
    """
    rows = stored(_set_aside(docs).withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "n_shingles", "component_id")
    wordless = F.col("n_shingles") == 0
    kept = rows.select("row", "doc_id", F.xxhash64("text").alias("content")).join(groups, "row").groupBy(
        F.when(~wordless | F.col("doc_id").isNull(), F.col("component_id")).alias("component"),
        F.when(wordless, F.struct("doc_id", "content")).alias("same")) \
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first"))
    return _restored(rows.join(kept.select("first.row"), "row", "left_semi"), docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop texts of which nothing is left."""
    done = remove_repeats(_set_aside(docs)).where("text is null or text != '' or n_removed = 0")
    done = _restored(done, docs.columns)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return done


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document's ids in training sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
