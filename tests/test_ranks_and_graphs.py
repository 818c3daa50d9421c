"""Compare distributed percentiles and connected components with brute force on generated inputs."""

from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.operators.graph import connected_components
from gaugeline.operators.incidents import incident_groups
from gaugeline.operators.ranks import exact_percentiles
from tests.compare import assert_rows
from tests.rows import create_clean_df, delivery

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


@few_examples
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from("ab"),
            st.floats(-1e12, 1e12) | st.integers(-3, 3).map(float),
        ),
        min_size=1,
        max_size=120,
    ),
    width=st.sampled_from([0.5, 1e3, 1e15]),
)
def test_percentiles_are_exact(spark, rows, width):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    df = spark.createDataFrame(pa.table(list(zip(*rows)), names=["key", "value"]))
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for row_key, value in rows if row_key == key)
        ranks = [
            -(-len(values) * percentile // 100) for percentile in percentiles.values()
        ]
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    assert_rows(exact_percentiles(df, ["key"], "value", percentiles, width), expected)


def test_long_chain_forms_one_connected_component(spark):
    nodes = [i * 389 % 1009 for i in range(1009)]
    edges_df = spark.createDataFrame(
        pa.table({"a": [*nodes[:-1], 5000], "b": [*nodes[1:], 5000]})
    )
    assert_rows(connected_components(edges_df), [(node, 0) for node in range(1, 1009)])


@few_examples
@given(
    visits=st.lists(
        st.tuples(
            st.sampled_from("abcdefghijkl"), st.sampled_from("xy"), st.integers(0, 6)
        ),
        min_size=25,
        max_size=50,
    )
)
def test_incident_groups_match_pairwise_reference(spark, visits):
    site_minutes = {}
    for device, site, minute in visits:
        site_minutes.setdefault(device, set()).add((site, minute))
    edges = [
        (a, b)
        for a, b in combinations(site_minutes, 2)
        if len(site_minutes[a] & site_minutes[b]) > 1
    ]
    roots = find_connected_components(site_minutes, edges)
    rows = [
        delivery(device, minute * 60 + second, site=site)
        for second, (device, site, minute) in enumerate(visits)
    ]
    expected = [
        (device, root, list(roots.values()).count(root))
        for device, root in roots.items()
    ]
    assert_rows(incident_groups(create_clean_df(spark, rows)), expected)


def test_large_incident_avoids_pairwise_join_explosion(spark):
    anomalies_df = spark.range(200_000).selectExpr(
        "lpad(id div 2, 6, '0') AS device_id",
        "'north' AS site",
        "timestamp_seconds(60 * (id % 2)) AS event_time",
    )
    groups_df = incident_groups(anomalies_df).groupBy("group_id", "group_size").count()
    assert_rows(groups_df, [("000000", 100_000, 100_000)])
