"""The operators applied to the tables ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.centroids import cluster, stepped
from tripcraft.llm.compression_quality import score_quality, train_compression_model
from tripcraft.llm.jaccard_join import near_duplicates
from tripcraft.llm.language import identify_language, train_language_model
from tripcraft.llm.nearest import quantised, top_k, usable
from tripcraft.llm.packing import pack_documents
from tripcraft.llm.page_text import main_text
from tripcraft.llm.quality_rules import quality_rules
from tripcraft.llm.sentence_pieces import encode_pieces
from tripcraft.llm.suffix_dedup import cut_repeats
from tripcraft.llm.text import id_remainder, table
from tripcraft.llm.token_output import token_matrix
from tripcraft.llm.tokens import tokenizer_file
from tripcraft.llm.toxicity import score_toxicity, train_toxicity_model


def robust_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the rules keep it."""
    judged = quality_rules(table(spark, folder, "documents"))
    return judged.select("doc_id", *[F.col(k).cast("long").alias(k) for k in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a good quality label for every document; a fifth of the ids is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = train_compression_model(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a toxic label for every document; a third of the ids is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = train_toxicity_model(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out."""
    docs = table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 ids."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_token_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 4096 ids."""
    return token_matrix(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, on components in steps of 1/256."""
    vectors = table(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0).withColumn("score", F.col("score").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its group of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that a smaller id has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(docs, model, check=True).select("doc_id", F.size("ids").alias("n_ids"), "ids", "round_trip")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of 64 components with its cluster of eight, on components in steps of 1/1024."""
    vectors = table(spark, folder, "embeddings").where(F.size("embedding") == 64).select(
        "vec_id", stepped(F.col("embedding")).alias("vector"))
    start = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = cluster(vectors, start)
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(k, sums.get(k, 0), sum(sums.values()), name) for k, name in enumerate(names)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page and its number of characters."""
    return main_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").alias("n_chars")
                                                           .cast("long"))
