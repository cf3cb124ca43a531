"""Summaries of a stream in which rows are repeated or revised.

That takes two aggregations in a row, first per figure and then per group, which a stream without a
watermark cannot do. So the figures are kept in a table, and each batch summarizes anew just the
groups that it touched.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sheetpanel.keys import ISSUE_ORDER
from sheetpanel.operators.groups import null_safe_join, prefilter_by_keys
from sheetpanel.operators.standing import standing
from sheetpanel.sources.tables import repartition_if_small
from sheetpanel.sources.warehouse import Warehouse
from sheetpanel.streaming.sinks import create_batch_writer


def track_summary(
    messages: DataFrame,
    period: Sequence[str],
    labels: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    table: str,
) -> DataStreamWriter:
    """Keep `table` equal to `summarize` of the standing messages, which are kept in `<table>_figures`.

    A group is a publisher's `period`, given as a year and a time within it. `labels` tell a group's
    figures apart. `summarize` must treat each group on its own.
    """
    group = ["publisher_id", *period]
    figures_table = f"{table}_figures"
    figure = [*period, "publisher_id", *labels]
    values = [column for column in messages.columns if column not in figure]

    def store(batch: DataFrame) -> None:
        has_history = warehouse.edition(figures_table) is not None
        winners = standing(
            repartition_if_small(batch, group), figure, values
        ).sortWithinPartitions(*period)
        figures = warehouse.upsert(
            figures_table, winners, figure, ISSUE_ORDER, partition_by=period[0]
        )
        if has_history:
            nearby = prefilter_by_keys(
                warehouse.load(figures_table), figures.select(*period).distinct()
            )
            figures = null_safe_join(
                nearby, figures.select(*group).distinct(), group, "left_semi"
            )
        warehouse.upsert(table, summarize(figures), group)

    return create_batch_writer(messages, store, warehouse, table)
