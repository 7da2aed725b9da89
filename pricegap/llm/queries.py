"""Predefined reports that run each corpus operator over a whole table.

Most take ``(spark, source)``, where ``source`` is a directory containing ``TABLE.parquet``. Reports that write files
use the session's shared scratch directory and compute their results by reading those files back.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from pricegap.llm.classifier import QualityModel, is_held_out, train_quality_model
from pricegap.llm.decontamination import find_leaks
from pricegap.llm.frames import materialize_and_cleanup, text_bytes
from pricegap.llm.licenses import scan_licenses
from pricegap.llm.manifest import proof_digest, write_manifest
from pricegap.llm.mixing import MixPlan, round_robin_weights, plan_mix
from pricegap.llm.near_dedup import find_near_duplicates
from pricegap.llm.notices import BASE_NOTICES
from pricegap.llm.passage_dedup import remove_repeated_passages
from pricegap.llm.repetition import apply_repetition_rules
from pricegap.llm.sharding import write_shards
from pricegap.llm.substring_dedup import remove_repeated_substrings
from pricegap.llm.token_store import write_token_store
from pricegap.llm.warc import read_archives, write_archives
from pricegap.llm.whitening import identity_error, whiten
from pricegap.session import new_scratch_dir

NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def fit_quality_model(docs_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Train the quality classifier on all labels except the held-out fold."""
    return train_quality_model(docs_df, labels_df.filter(~is_held_out()))


def plan_standard_mix(docs_df: DataFrame) -> MixPlan:
    """Plan a mix the same size as the corpus, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return plan_mix(docs_df, round_robin_weights(*SOURCE_WEIGHTS))


def compute_token_checksums(
    docs_df: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read each document back through the index, and compute a checksum of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = write_token_store(docs_df, folder, tokenizer_file, EOS_TOKEN_ID)
    tokens_df = store.read(store.catalog(docs_df.sparkSession))
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "copy"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the best-matching item."""
    leaks_df = find_leaks(
        read_table(spark, source), read_table(spark, source, "benchmark")
    )
    best_match = get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
    )


def shuffled_shards(spark: SparkSession, source: str) -> DataFrame:
    """Write shuffled shards balanced by row count, then read back each document's shard and slot."""
    return write_shards(
        read_table(spark, source), new_scratch_dir(spark), NUM_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    mix = plan_standard_mix(read_table(spark, source))
    joined_df = mix.choices.join(
        mix.sources, col("pattern")[0].eqNullSafe(col("source"))
    )
    return joined_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        size("taken_for").alias("copies"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out from training."""
    docs_df = read_table(spark, source)
    scored_df = fit_quality_model(docs_df, read_table(spark, source, "labels")).score(
        docs_df
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_store_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and report each one's offset and token id checksum."""
    return compute_token_checksums(
        read_table(spark, source), new_scratch_dir(spark), tokenizer_dir
    )


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record metadata."""
    folder = new_scratch_dir(spark)
    write_archives(read_table(spark, source, "pages"), folder, datetime.now(UTC))
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removed byte count and a digest of the rest."""
    num_bytes = length(text_bytes()).cast("bigint")
    return remove_repeated_substrings(read_table(spark, source)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicates(read_table(spark, source))


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report the licences detected in each document, the positions of base notices and the best match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("licenses")
    base_matches = F.filter(matches, lambda match: match["notice"] < len(BASE_NOTICES))
    return scan_licenses(read_table(spark, source)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def repetition_rules(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    metrics_df = apply_repetition_rules(read_table(spark, source))
    return metrics_df.select(
        "doc_id", *base_columns, "kept", "covered", "longest_repeat"
    )


def passage_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and a digest of the rest."""
    num_removed = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    normalized = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"[\t-\r]\s*| \s+", " ")
    )
    return remove_repeated_passages(read_table(spark, source)).select(
        "doc_id",
        "n_words",
        num_removed.cast("bigint").alias("n_removed"),
        sha2(normalized, 256).alias("kept_sha256"),
    )


def audit_corpus_copy(docs_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Verify each row of ``copy_df`` against the manifest of ``docs_df`` and include the supporting digests."""
    audit_df = (
        write_manifest(docs_df)
        .verify(copy_df)
        .withColumn("proof_sha256", proof_digest(col("proof")))
    )
    return audit_df.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def whitening_report(vectors_df: DataFrame, components: int = 8) -> DataFrame:
    """Report the top whitened components of each valid fixed-point ``embedding``, one row per ``vec_id`` and component.

    Each row also has the vector count ``n``, the component's explained variance ratio, and the error between the
    output covariance and the identity matrix. ``deviation`` is the squared distance from the mean times ``n ** 2``.
    It is an exact integer, or null on 64-bit overflow.
    """
    df, model = whiten(vectors_df.select("vec_id", "embedding"), components=components)
    df = materialize_and_cleanup(df.filter(isnotnull("whitened")))
    explained_ratios = model.explained[:components]
    sums_by_dimension = (
        df.select(posexplode("embedding")).groupBy("pos").agg(try_sum("col")).collect()
    )
    sums = lit([total for _, total in sorted(sums_by_dimension)]).cast("array<bigint>")
    n = lit(model.count).cast("bigint")
    scaled_diffs = zip_with(
        "embedding",
        sums,
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        scaled_diffs, n * 0, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
    )
    deviations_df = df.select("vec_id", deviation.alias("deviation"), "whitened")
    return deviations_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(explained_ratios)[col("pos")].alias("explained"),
        lit(identity_error(df)).alias("identity_error"),
    )
