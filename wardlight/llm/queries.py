"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.corpus import read_corpus_table
from wardlight.llm.decontamination import Decontaminator
from wardlight.llm.license_scan import scan_licenses
from wardlight.llm.mixing import Mixer
from wardlight.llm.near_dedup import find_near_duplicate_groups
from wardlight.llm.quality import classify_quality
from wardlight.llm.token_store import TokenStore
from wardlight.llm.tokenizing import get_tokenizer_path
from wardlight.llm.toxicity import ToxicityModel
from wardlight.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from wardlight.scratch import new_folder

TOKENIZER, END_ID = "word_bpe_49k.json", 1
MIXER = Mixer(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def _is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `documents` using the labels in `data_dir`, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return ToxicityModel.fit(documents, labels.filter(~_is_held_out()), score_all=True)


def write_tokens(documents: DataFrame, path: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    store = TokenStore(documents.sparkSession, path)
    store.write(documents, get_tokenizer_path(TOKENIZER), END_ID)
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into binary shards and return each document's offset, token count and checksum."""
    return write_tokens(
        read_corpus_table(spark, data_dir, "documents"), new_folder(spark, "tokens")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    return MIXER.mix(read_corpus_table(spark, data_dir, "documents")).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to a model of the URL text."""
    classified_df = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "reject_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = fit_toxicity(documents, data_dir).score(documents)
    predicted = (scored.score >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_ratio",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase matches and the labels of its matched phrases and notices."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrase_starts)) AS n_base",
        "bigint(array_min(phrase_starts)) AS first_word",
        "bigint(array_max(phrase_starts)) AS last_word",
        "array_join(phrase_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "containment AS score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the length and repetition filters and are predicted good from the rule votes."""
    return (
        classify_quality(read_corpus_table(spark, data_dir, "documents"))
        .withColumn(
            "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "good AND NOT base_failed AS kept",
            "good_probability",
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping word count, matched items and spans."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    scanned = Decontaminator(benchmark).scan(documents)
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "array_join(transform(spans, span -> concat_ws(':', span.start, span.end)), ',') AS spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
