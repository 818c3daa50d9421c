"""Test that each corpus pipeline stage drops exactly the expected documents."""

import pytest

import corpus_pipeline
from gaugeline.llm import jobs
from gaugeline.sources.scratch import materialize
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import generate_words, table, with_extra_columns

SCHEMA = "doc_id long, text string, lang string, source string"
ITEM_WORDS = generate_words("item", 30)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus. IDs below 100 are clean; stage ``doc_id // 100`` drops the rest."""
    words_by_id = {doc_id: generate_words(doc_id, 100) for doc_id in range(30)}
    words_by_id |= {
        100: [],
        101: ["12", "34"] * 20,
        102: generate_words(0, 50, "абвгдежз"),
    }
    words_by_id |= {
        200 + n: [f"{word}###" for word in generate_words(-n - 1, 100)]
        for n in range(20)
    }
    words_by_id |= {250: generate_words(1, 3), 251: generate_words(1, 10) * 5}
    words_by_id |= {
        300: words_by_id[3],
        301: [*words_by_id[4], "more"],
        400: generate_words("x", 80) + ITEM_WORDS,
    }
    rows = [
        (n, " ".join(words), "xx" if n % 2 else None, f"s{n % 2}")
        for n, words in words_by_id.items()
    ]
    rows += [
        (103, None, None, None),
        rows[5],
        (30, " ".join(generate_words(30, 50_000)), None, None),
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(n, int(n < 100)) for n in (*range(30), *range(200, 220))]
    tables = {
        "documents": with_extra_columns(
            table(spark, rows, SCHEMA), "score", "kept", "size", "n_words"
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(
            spark, [(0, " ".join(ITEM_WORDS))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def test_each_stage_drops_only_expected_documents(spark, planted):
    docs_df = original_df = jobs.read_table(spark, planted, "documents")
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs_df = materialize(stage(spark, docs_df, planted))
        original_df = original_df.distinct() if name == "near_dedup" else original_df
        assert docs_df.columns == original_df.columns
        assert_rows(
            docs_df,
            to_tuples(
                original_df.filter(f"doc_id div 100 NOT BETWEEN 1 AND {stage_number}")
            ),
        )


def test_language_filter_drops_mislabeled_documents(spark, planted):
    # Synthetic texts. The last one is repeated and uses a script that does not match its label.
    rows = [(n, " ".join(generate_words(n, 100)), "xx", "s") for n in range(30)]
    rows += [
        (n, " ".join(generate_words(0, 50, "абвгдежз")), "xx", "s")
        for n in range(100, 104)
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, rows, SCHEMA), planted
    )
    assert_rows(filtered_df, rows[:30])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_tables_and_null_rows(spark, planted, stage):
    assert stage(spark, table(spark, [], SCHEMA), planted).isEmpty()
    nulls_df = table(
        spark, [(None, None, None, None)] * 2 + [(1, "", None, None)], SCHEMA
    )
    keeps_rows = stage in (
        corpus_pipeline.keep_one_copy,
        corpus_pipeline.drop_benchmark_leaks,
    )
    assert stage(spark, nulls_df, planted).count() == 3 * keeps_rows


def test_full_pipeline_has_no_duplicates_within_an_epoch(spark, medium_dir):
    mix_df = corpus_pipeline.run(spark, medium_dir)
    assert mix_df.columns == [
        *jobs.read_table(spark, medium_dir, "documents").columns,
        "epoch",
    ]
    assert mix_df.count() == mix_df.select("text", "epoch").distinct().count() > 700
    assert_rows(mix_df.select("epoch").distinct(), [(1,), (2,)])
