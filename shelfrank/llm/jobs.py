"""Corpus jobs. Each applies one operator to the full ``documents`` table and reports results for every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shelfrank.llm.byte_bpe import ByteVocabulary, encode_and_decode
from shelfrank.llm.inputs import (
    LANGUAGE_MODEL_FOLDS,
    RANKS_FILE,
    TOKENIZER_FILE,
    TOXICITY_FOLDS,
    is_held_out,
    read_documents,
    get_tokenizer_path,
    training_labels,
)
from shelfrank.llm.language_model import LanguageModel
from shelfrank.llm.licence_scan import scan_licences
from shelfrank.llm.line_quality import LINE_REJECT_REASONS, QualityRules, assess_quality
from shelfrank.llm.packing import HarmonicPacking, pack_documents
from shelfrank.llm.secret_scan import BASE_RULES, find_secrets
from shelfrank.llm.sharding import assign_shards
from shelfrank.llm.simhash import SimHash, near_duplicate_groups
from shelfrank.llm.smoothing import TrigramSettings
from shelfrank.llm.spot_signatures import (
    SpotSigs,
    signatures_to_hex,
    fingerprint_documents,
)
from shelfrank.llm.toxicity import ToxicityClassifier, ToxicitySettings
from shelfrank.sources.tables import TablePaths


def licence_report(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Report each document's declared licences, its licence category and the ids of the matching sentences."""
    list_cols = (
        concat_ws(",", name).alias(name) for name in ("licences", "sentence_ids")
    )
    return scan_licences(read_documents(spark, data)).select(
        "doc_id", "licence_category", *list_cols
    )


def simhash_groups(
    spark: SparkSession, data: TablePaths, *, method: SimHash = SimHash()
) -> DataFrame:
    """Compute each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups_df = near_duplicate_groups(read_documents(spark, data), method)
    return groups_df.select("doc_id", fingerprint_hex, "component_id", "group_size")


def byte_bpe_round_trip(
    spark: SparkSession, data: TablePaths, *, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = ByteVocabulary.read(ranks_path or get_tokenizer_path(RANKS_FILE))
    return encode_and_decode(read_documents(spark, data), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_plan(
    spark: SparkSession,
    data: TablePaths,
    *,
    tokenizer_path: str | None = None,
    method: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Assign each document segment to a training sequence, reporting a checksum instead of its token ids."""
    path = tokenizer_path or get_tokenizer_path(TOKENIZER_FILE)
    return pack_documents(read_documents(spark, data), path, method).drop("ids")


def language_model_scores(
    spark: SparkSession,
    data: TablePaths,
    *,
    settings: TrigramSettings = TrigramSettings(),
) -> DataFrame:
    """Train a trigram model on four of five folds, then compute trigram and unigram scores for all documents."""
    docs_df = read_documents(spark, data)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores_df = LanguageModel.fit(docs_df, settings, held_out=held_out).score(docs_df)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.drop("doc_id").columns
    )


def secret_report(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return concat_ws(",", spans)

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(
    spark: SparkSession,
    data: TablePaths,
    *,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Score every document's toxicity, with a third of the labels held out of training."""
    docs_df = read_documents(spark, data)
    scores_df = ToxicityClassifier.train(
        docs_df, training_labels(spark, data), settings
    ).score(docs_df)
    return scores_df.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def spot_fingerprints(
    spark: SparkSession, data: TablePaths, *, method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Compute each document's spot signatures and the length partition to search for its near duplicates."""
    fingerprints_df = fingerprint_documents(read_documents(spark, data), method)
    return fingerprints_df.select(
        "doc_id",
        signatures_to_hex(col("signatures")).alias("fingerprint"),
        "length_partition",
    )


def byte_balanced_shards(
    spark: SparkSession, data: TablePaths, *, n_shards: int = 40
) -> DataFrame:
    """Assign documents in id order to shards of roughly equal byte size, with a checksum of each text.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard would shift every boundary.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    sharded_df = assign_shards(
        read_documents(spark, data).withColumn("text_crc32", checksum), n_shards
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def quality_report(
    spark: SparkSession, data: TablePaths, *, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Report each document's quality metrics, rejected line counts and whether it passes the quality filter."""
    return assess_quality(read_documents(spark, data), rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(f"n_{reason}_lines" for reason in LINE_REJECT_REASONS),
    )
