"""Property-based tests for invariants that hold across the layers for any input."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.operators import reports
from gaugeline.operators.anomalies import detect_anomalies
from gaugeline.operators.cleaning import normalize_types
from gaugeline.operators.delivery import find_redeliveries
from gaugeline.operators.rollup import window_rollup
from tests.compare import assert_rows, to_records, to_tuples
from tests.rows import INF, NAN, at, create_clean_df, delivery, create_input_df

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)

deliveries_strategy = st.lists(
    st.builds(
        delivery,
        device=st.sampled_from(["a", "", None]),
        time=st.sampled_from([-3600, 0, 59.5, 60, None]),
        value=st.sampled_from([1.0, 90.0, 91.0, INF, NAN]),
        arrived=st.sampled_from([-3600, 0, 250, 300]),
        kind=st.sampled_from(["temperature", "flow"]),
        status=st.sampled_from(["OK", "ALERT", None]),
    ),
    min_size=10,
    max_size=40,
)


@few_examples
@given(rows=deliveries_strategy)
def test_cleaning_is_invariant_to_order_and_duplicates(spark, rows):
    assert_rows(
        create_clean_df(spark, rows[::-1] + rows[::2]),
        to_tuples(create_clean_df(spark, rows)),
    )


@few_examples
@given(rows=deliveries_strategy)
def test_row_counts_reconcile_across_layers(spark, rows):
    clean_df = create_clean_df(spark, rows)
    clean_count = clean_df.count()
    windows = to_records(window_rollup(clean_df))
    assert sum(window["n_readings"] for window in windows) == clean_count
    assert (
        sum(window["n_alerts"] for window in windows)
        <= detect_anomalies(clean_df).count()
    )

    redeliveries = to_records(
        find_redeliveries(normalize_types(create_input_df(spark, rows)))
    )
    valid_rows = [row for row in rows if row[0] is not None and row[6] is not None]
    assert (
        sum(reading["n_deliveries"] - 1 for reading in redeliveries)
        == len(valid_rows) - clean_count
    )

    [(last_1m, last_5m, last_60m, _)] = to_tuples(
        reports.throughput(clean_df, as_of=at(320))
    )
    assert last_1m <= last_5m <= last_60m <= clean_count
