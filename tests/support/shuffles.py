"""Collect shuffle metrics from executed query plans."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        is_shuffle = metric.isDefined() and node.nodeName() == "Exchange"
        child_counts = (
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return sum(child_counts, metric.get().value() if is_shuffle else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
