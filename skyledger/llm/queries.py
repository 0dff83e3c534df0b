"""Reports built on the corpus operators. Each ``query(spark, data_dir)`` returns one row per document.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``benchmark``
(item_id, text) as ``<table>.parquet``. Large values, such as texts and span lists, are reported as digests to
make runs easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.fingerprints import order_minhash, to_hex
from skyledger.llm.jaccard import count_links
from skyledger.llm.language import train_language_identifier
from skyledger.llm.license_templates import TEMPLATES
from skyledger.llm.licenses import find_licenses
from skyledger.llm.mixing import build_mixing_plan
from skyledger.llm.quality import train_quality_classifier
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.secrets import PLAIN_KINDS, find_secrets
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizing import tokenize
from skyledger.operators.numbering import number_rows
from skyledger.runtime import create_scratch_dir
from skyledger.sources.dataset import Dataset

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_COPIES = 2
GOOD_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BASE_LICENSE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = _documents(spark, data_dir, "source")
    plan = build_mixing_plan(
        docs, build_round_robin_weights(docs), MIX_SHARE, MIX_MAX_COPIES
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def build_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(
        F.col("source").isNull().alias("unnamed"), F.col("source").cast("string")
    ).distinct()
    weight_index = ((F.col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weight = F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    return number_rows(sources, ["unnamed", "source"], "place").select("source", weight)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained without the 25% ``held_out`` split."""
    docs = _documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_in_hash_bucket(4, 2)
    )
    predictions = train_language_identifier(docs.filter(~F.col("held_out"))).identify(
        docs
    )
    detail_cols = "verdict.score", "verdict.cross_entropy", "verdict.rejected"
    return predictions.select(
        "doc_id", "held_out", F.col("verdict.lang").alias("lang_pred"), *detail_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without the 20% ``held_out`` split."""
    docs = _documents(spark, data_dir)
    held_out = _is_in_hash_bucket(5, 0)
    labels = (
        Dataset(spark, data_dir)
        .read("labels")
        .select("doc_id", F.col("quality").alias("label"))
    )
    score = train_quality_classifier(docs, labels.filter(~held_out)).score("text")
    scored_docs = docs.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY).cast("int")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarize the matching items."""
    contamination = find_contamination(
        _documents(spark, data_dir), Dataset(spark, data_dir).read("benchmark")
    )
    item_ids = F.array_distinct(F.array_compact("matches.item_id"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that also occur in an earlier document."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint, which diverges as the text is edited or reordered."""
    fingerprints = _documents(spark, data_dir).select(
        "doc_id", order_minhash("text").alias("fingerprint")
    )
    return fingerprints.withColumn("fingerprint", to_hex("fingerprint"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's position in them."""
    return store_tokens(_documents(spark, data_dir))


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files (to a scratch directory by default) and read back each document's position and checksum."""
    output_dir = output_dir or str(create_scratch_dir(docs.sparkSession, "tokens"))
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(tokenize(docs, tokenizer_file, END_ID, by_word=True), output_dir)
    stored_tokens = read_token_files(docs.sparkSession, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the ``PLAIN_KINDS`` matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    findings = _documents(spark, data_dir).select(
        "doc_id", find_secrets("text").alias("secrets")
    )
    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PLAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count (Jaccard >= 0.75 on five-word shingles)."""
    return count_links(_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, best match score and ``BASE_LICENSE_PHRASES`` match positions."""

    def format_labels(notices_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{notices_col}.label")), ",")

    base_ids = [
        index
        for index, template in enumerate(TEMPLATES)
        if " ".join(template.words) in BASE_LICENSE_PHRASES
    ]
    findings = find_licenses(_documents(spark, data_dir))
    return findings.withColumn(
        "base", F.filter("licenses", lambda notice: notice["template"].isin(base_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def _documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return (
        Dataset(spark, data_dir).read("documents").select("doc_id", "text", *extra_cols)
    )


def _is_in_hash_bucket(num_buckets: int, bucket: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string maps to ``bucket``.

    A null id yields null, so its row is excluded from both sides of a split.
    """
    return F.crc32(F.col("doc_id").cast("string")) % num_buckets == bucket
