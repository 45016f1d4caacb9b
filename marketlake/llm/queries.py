"""The operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.centroids import cluster_points, first_by_hash, grid_points
from marketlake.llm.decontamination import benchmark_matches
from marketlake.llm.jaccard_join import jaccard_components
from marketlake.llm.license_scan import scan_licenses
from marketlake.llm.line_dedup import drop_repeated_lines
from marketlake.llm.lm_scoring import score_documents, train_models
from marketlake.llm.mixing import sample_copies
from marketlake.llm.quality import QualityModel, fit_quality
from marketlake.llm.substring_dedup import drop_repeated_passages
from marketlake.llm.text import stored
from marketlake.llm.token_alignment import ByteLevel, Pieces, align_tokens, read_file, with_link_counts
from marketlake.sources.tables import read_table


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document, by source weights."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return sample_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the later occurrences of passages of three or more lines."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and where it stands."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def held_out(key: str) -> Column:
    """Rows of the fold that tests the classifier; their labels are never learned."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(3)) == 1


def learned_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The classifier that all queries share: good documents outside the test fold are its trusted ones."""
    return fit_quality(docs, labels.filter("quality = 1").filter(~held_out("doc_id")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being good, and whether its label was kept from the classifier."""
    docs = read_table(spark, tables_dir, "documents")
    model = learned_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 50 or more words that an earlier one has, as a digest of what is left."""
    left = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group it belongs to, joined where they share nine tenths of their three-word shingles."""
    return jaccard_components(read_table(spark, tables_dir, "documents"), shingle=3, percent=90)


def domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better a model of good documents predicts each document than one of the whole corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = read_table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id", F.lit(True).alias("target"))
    # Labels grow with the corpus, so they are joined in the same way at every size.
    return score_documents(docs, train_models(docs.join(good.hint("merge"), "doc_id", "left")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or quotes, and where."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its cluster, and how tight that cluster and all of them are."""
    points = stored(grid_points(read_table(spark, tables_dir, "embeddings")), "grid-points")
    starts = first_by_hash(points)
    if not len(starts):
        return points.selectExpr("vec_id", *(f"CAST(NULL AS {t}) AS {c}" for c, t in CLUSTER_COLUMNS.items()))
    found = cluster_points(points, starts)
    # One row for each centroid.
    names = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(found.centroids.tolist())], "cluster int, centroid string")
    inertia = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    per_cluster = inertia.join(names, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"), F.sha2("centroid", 256).alias("centroid_sha256")
    )
    return found.members.join(F.broadcast(per_cluster), "cluster").select("vec_id", *CLUSTER_COLUMNS)


CLUSTER_COLUMNS = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual each of its links is in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    a, b = ByteLevel(read_file(f"{folder}/byte_bpe_50k.json")), Pieces(read_file(f"{folder}/piece_bpe_32k.model"))
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"
    )
