"""Running pass and fail counts for the quality rules that a stream applies."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, count, count_if
from pyspark.sql.types import StructType

from gaugeline.operators.quality import QualityRule
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.tables import Namespace, SnapshotTable

_RULE_COUNTS_SCHEMA = "rule string, action string, n_passed bigint, n_failed bigint"

_BatchWriter = Callable[[DataFrame, str], None]


def open_rule_count_table(namespace: Namespace, name: str) -> SnapshotTable:
    """Open the rule count table, which has one row per rule once any data has been validated."""
    comment = "Passes and failures per quality rule since the last reset"
    return SnapshotTable(
        namespace, name, StructType.fromDDL(_RULE_COUNTS_SCHEMA), comment
    )


def wrap_with_rule_counts(
    write_batch: _BatchWriter, rules: Sequence[QualityRule], counts_table: SnapshotTable
) -> _BatchWriter:
    """Wrap ``write_batch`` to add each micro-batch's rule counts to ``counts_table`` exactly once.

    The counts are observed while ``write_batch`` evaluates the batch, which it must do once.
    """
    pass_counts: Counter[str] = Counter()
    fail_counts: Counter[str] = Counter()
    for row in counts_table.read().collect():
        pass_counts[row.rule], fail_counts[row.rule] = row.n_passed, row.n_failed

    def write_and_count(batch_df: DataFrame, label: str) -> None:
        observation = Observation()
        failures = array(*(count_if(rule.fails()) for rule in rules)).alias("failures")
        write_batch(
            batch_df.observe(observation, count("*").alias("n_tested"), failures), label
        )
        if not observation.get["n_tested"] or counts_table.has(label):
            return
        for rule, n_failed in zip(rules, observation.get["failures"]):
            pass_counts[rule.name] += observation.get["n_tested"] - n_failed
            fail_counts[rule.name] += n_failed
        rows = [
            (rule.name, rule.action, pass_counts[rule.name], fail_counts[rule.name])
            for rule in rules
        ]
        counts_table.replace(
            create_literal_df(counts_table.spark, rows, _RULE_COUNTS_SCHEMA), label
        )

    return write_and_count if rules else write_batch
