"""Build a training data mix from raw documents.

Each stage takes the session, the previous stage's output, and the data directory. Every stage but
the last preserves its input columns, regardless of their names. The first stage drops null and
empty texts, but later stages still define how they handle them. Empty input produces empty output
at every stage.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gaugeline.llm import decontamination, language, mixing, quality
from gaugeline.llm.frames import filter_on_derived_columns
from gaugeline.llm.jobs import read_table, standard_mix
from gaugeline.llm.near_duplicates import drop_near_duplicates
from gaugeline.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5
MAX_BITS_PER_BYTE = 8
LANGUAGE_FOLDS = 2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or do not confidently match a labelled language.

    Texts are hashed into folds, and each fold is scored by a model trained on the others. This
    keeps a text and its duplicates out of the model that scores it, so a language needs labelled
    texts in more than one fold.

    A null ``lang`` is not penalized, and duplicate rows are kept or dropped together.
    """
    is_known = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("bits_per_byte") <= MAX_BITS_PER_BYTE
    )
    fold = pmod(xxhash64("text"), lit(LANGUAGE_FOLDS))
    filtered_dfs = []
    for fold_id in range(LANGUAGE_FOLDS):
        model = language.fit_language_model(docs.filter(fold != fold_id))
        classify = partial(language.identify_language, model=model)
        filtered_dfs.append(
            filter_on_derived_columns(docs.filter(fold == fold_id), classify, is_known)
        )
    return reduce(DataFrame.union, filtered_dfs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail a base quality rule or a rule learned from labels.

    Null and empty texts fail the base rules. Duplicate rows are kept or dropped together.
    """
    rules = quality.fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return filter_on_derived_columns(
        docs, lambda df: quality.evaluate_quality(df, rules), col("kept")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping one row with the lowest id.

    Texts without words and rows without an id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for ids whose text contains a benchmark item. Null and empty texts are kept."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, numbering copies in ``epoch``.

    Texts without words are dropped, and a null source is treated as a separate source.
    """
    return mixing.apply_mix(docs, standard_mix(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
