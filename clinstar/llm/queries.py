"""Ready jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.llm import (
    byte_bpe,
    centroid_clustering,
    chat_format,
    decontamination,
    document_sketch,
    html_extraction,
    importance_sampling,
    language_id,
    license_scan,
    line_quality,
    lm_scoring,
    simhash_dedup,
    warc_archive,
)
from clinstar.llm.storage import read_table


def _remainder(doc_id: str, divisor: int) -> F.Column:
    """A fixed split of documents: CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def format_chats(conversations: DataFrame) -> DataFrame:
    """Digests of turns and learned texts, read back from the formatted conversations."""
    formatted = chat_format.format_conversations(conversations)
    turns = F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n")))
    return chat_format.read_conversations(formatted).select(
        "conv_id",
        F.size("messages").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    index = warc_archive.archive_pages(read_table(spark, folder, "pages"))
    return warc_archive.read_archive(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return line_quality.judge_documents(read_table(spark, folder, "documents"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a byte-context model; a tenth is held out of training."""
    docs = read_table(spark, folder, "documents")
    return lm_scoring.score_documents(docs.withColumn("held_out", _remainder("doc_id", 10) == 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third is held out of training."""
    docs = read_table(spark, folder, "documents")
    trees = language_id.fit_languages(docs.where(_remainder("doc_id", 3) != 1))
    return language_id.predict_languages(docs, trees).select(
        "doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract_pages(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return token_digests(byte_bpe.encode_documents(read_table(spark, folder, "documents")))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token counts with digests of the ids and of the decoded bytes."""
    return byte_bpe.decode_documents(encoded).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of benchmark items, with the overlaps."""
    return decontamination.find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def file_licenses(files: DataFrame) -> DataFrame:
    """Licence of every file, from its own notice or the nearest licence file above it."""
    return license_scan.scan_licenses(files)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of every usable embedding vector."""
    return centroid_clustering.cluster_vectors(read_table(spark, folder, "embeddings")).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        centroid_clustering.centroid_digest("centroid").alias("centroid_sha256"),
    )


def compared_texts(texts: DataFrame) -> DataFrame:
    """Fingerprints of each ``text`` and of its ``edited`` form, and how alike text, edited and ``next_text`` are."""
    compared = texts.withColumn("found", document_sketch.compare_texts("text", "edited", "next_text"))
    return compared.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.base64(F.col("found.sketches")[0]).alias("fingerprint"),
        F.base64(F.col("found.sketches")[1]).alias("edited_fingerprint"),
        F.col("found.alike")[0].alias("near_edited"),
        F.col("found.alike")[1].alias("near_next"),
        F.col("found.distinct").alias("distinct_shingles"),
    )


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to resemble the benchmark texts, with weights and ranks."""
    return importance_sampling.draw_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
