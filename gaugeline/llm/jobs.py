"""Predefined jobs over a directory of corpus tables stored as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, nvl2, regexp_extract

from gaugeline.llm import decontamination, language, mixing, quality, toxicity, urls
from gaugeline.llm.near_duplicates import near_duplicate_groups
from gaugeline.llm.token_counts import count_tokens
from gaugeline.session import configure_session
from gaugeline.sources.literals import create_literal_df

# Static URL rules as (host, path, verdict).
URL_RULES = [
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
]

# Weights assigned to sources round-robin, and the size of the mix relative to the corpus.
SOURCE_WEIGHTS = 5, 2, 1
MIX_SCALE = 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 0.85 Jaccard similarity of three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=3, threshold=0.85)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one third ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's toxicity, with one fifth of the labels ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, train_labels)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the static rules, falling back to rules mined from labelled pages.

    A page is labelled with the verdict of its static rule. If none matches, the last number in its
    path is used as a ``doc_id`` join key, and the page is labelled blocked if that document is
    labelled low-quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    unwanted = ((col("quality") == 0) | (col("toxic") == 1)).alias("unwanted")
    labels = read_table(spark, data_dir, "labels").select("doc_id", unwanted)
    path_doc_id = regexp_extract("path", r"/(\d++)\D*+$", 1).try_cast("long")
    labelled = urls.classify_urls(pages, rules).join(
        labels, path_doc_id == col("doc_id"), "left"
    )
    blocked = nvl2("rule", col("verdict") == urls.BLOCK, "unwanted").alias("blocked")
    classified = urls.classify_urls(
        pages, rules, urls.mine_block_rules(labelled.select("url", blocked))
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and evaluate the base and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = quality.evaluate_quality(docs, rules)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched item count and minimum edit distance."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.contamination_report(docs, leaks)


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix weighted by ``SOURCE_WEIGHTS``, targeting ``MIX_SCALE`` times the word count."""
    doc_sizes = mixing.document_sizes(docs)
    source_sizes = mixing.source_sizes(doc_sizes)
    weights = dict(zip(source_sizes, cycle(SOURCE_WEIGHTS)))
    return mixing.plan_mix(
        doc_sizes, weights, MIX_SCALE * sum(source_sizes.values()), max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    plan = standard_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag any over ``limit`` tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), "byte_bpe_50k.json")
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)
