"""Query entry points that run the operators with production settings, as functions of (spark, data_dir).

`data_dir` contains `documents`, `labels`, `benchmark`, `pages`, `conversations` and `embeddings`, each stored as
`<name>.parquet`. Tokenizer files are loaded from the directory given by TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.execution import new_scratch_path
from gaugeflow.llm.byte_bpe import MergeRanks, encode_texts
from gaugeflow.llm.chat_digests import digest_conversations
from gaugeflow.llm.chat_format import format_conversations, text_to_parts
from gaugeflow.llm.compression_classifier import CompressionClassifier, train_classifier
from gaugeflow.llm.curve_packing import pack_documents
from gaugeflow.llm.decontamination import decontaminate
from gaugeflow.llm.fuzzy_lines import remove_repeated_lines
from gaugeflow.llm.jaccard_join import assign_similarity_groups
from gaugeflow.llm.lookup_kmeans import KMeansConfig, cluster_vectors, strict_sum
from gaugeflow.llm.merkle_manifest import (
    LEAF_FIELDS,
    folded_root,
    leaf_digest,
    publish_manifest,
)
from gaugeflow.llm.quality_rules import evaluate_quality
from gaugeflow.llm.token_files import read_token_files, write_token_files
from gaugeflow.llm.tokenization import Vocabulary
from gaugeflow.llm.url_filter import classify_urls
from gaugeflow.relational.skew import broadcast_if_small
from gaugeflow.sources.tables import repartition_if_small

# Vocabulary files, and the end-of-document token ids for token files and packed sequences.
BYTE_VOCABULARY = "byte_bpe_50k.json"
FILE_END_ID = 0
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_END_ID = 2
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Dropping a good document is worse than keeping a borderline one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3

URL_RULES_SQL = """
VALUES ('allow', 'com', '/'),
       ('block', 'example.com', '/en/'),
       ('allow', 'www.example.com', '/en/'),
       ('block', 'net', '/es/'),
       ('block', 'net', '/fr/')
AS rules (verdict, host, path)
"""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs for operators that process text without a shuffle of their own."""
    path = f"{data_dir}/documents.parquet"
    return repartition_if_small(spark.read.parquet(path), path, "doc_id")


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    documents = read_input(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    release = write_token_files(
        documents, output_dir, Vocabulary.from_file(BYTE_VOCABULARY), FILE_END_ID
    )
    return read_token_files(release).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences with `pack_documents` and add a checksum to each chunk."""
    chunks = pack_documents(
        documents, Vocabulary.from_file(WORD_VOCABULARY), SEQUENCE_END_ID
    )
    document_cols = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return chunks.select(*document_cols, "sequence_id", "offset", "curve_key", "ids")


def curve_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document chunk after packing the corpus in Hilbert curve order."""
    return pack_with_checksums(read_documents(spark, data_dir)).drop("ids")


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the URL rules or the models trained on them."""
    return classify_urls(
        read_input(spark, data_dir, "pages").select("page_id", "url"),
        spark.sql(URL_RULES_SQL),
    ).drop("url")


def format_and_digest_chats(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (conv_id, turn, role, text) and compute a digest of each formatted conversation."""
    turns_with_parts = turns.withColumn("parts", text_to_parts(F.col("text")))
    return digest_conversations(
        format_conversations(turns_with_parts, Vocabulary.from_file(BYTE_VOCABULARY))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return assign_similarity_groups(read_input(spark, data_dir, "documents"))


def adaptive_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the limits for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("outside", ",").alias("outside"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matched items."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return decontaminate(documents, read_input(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _is_held_out() -> Column:
    """Return true for the deterministic 20% of doc ids that are held out to evaluate the classifier."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> CompressionClassifier:
    """Train a classifier on the `quality` labels, excluding the holdout set."""
    return train_classifier(
        documents,
        labels.filter(~_is_held_out()).selectExpr("doc_id", "quality AS label"),
    )


def compression_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and its predicted label."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    scored = quality_classifier(documents, read_input(spark, data_dir, "labels")).score(
        documents
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _hash_number_array(col_name: str) -> Column:
    return F.sha2(F.array_join(F.col(col_name).cast("array<string>"), ","), 256)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and of the decoded bytes."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_texts(
        documents, MergeRanks.from_file(MULTILINGUAL_RANKS_FILE), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hash_number_array("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def verify_copies(documents: DataFrame) -> DataFrame:
    """Publish a manifest of the documents, then verify each row's proof with `copied_text` substituted for `text`."""
    copy_digest = leaf_digest(
        ["copied_text" if field == "text" else field for field in LEAF_FIELDS]
    )
    manifest = publish_manifest(
        documents,
        new_scratch_path(documents.sparkSession, "manifest"),
        note=copy_digest,
    )
    sibling_digests = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    recomputed = manifest.prove().select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(sibling_digests, 256).alias("proof_sha256"),
        folded_root(F.col("note"), F.col("proof")).alias("folded_root"),
    )
    return recomputed.withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and squared distance, with the cluster inertia, total inertia and centroid digest."""
    config = KMeansConfig()
    clustering = cluster_vectors(read_input(spark, data_dir, "embeddings"), config)
    total_inertia = clustering.clusters.agg(strict_sum("inertia")).first()[0]
    clusters = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total_inertia).cast("long").alias("inertia"),
        _hash_number_array("centroid").alias("centroid_sha256"),
    )
    joined = clustering.members.join(
        broadcast_if_small(clusters, config.clusters), "cluster"
    )
    return joined.select(*clustering.members.columns, *clusters.columns[1:])
