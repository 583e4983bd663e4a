"""Export a DataFrame as one column-oriented JSON document per group."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.skew import join_lookup
from panelcast.sources.tables import ONE_FILE, Table


def write_documents(
    df: DataFrame,
    path: str,
    group_col: str,
    label_col: str,
    root_key: str,
    value_cols: Sequence[str],
) -> None:
    """Write one ``{root_key: {column: {label: value}}}`` file per ``group_col`` partition under ``path``.

    A document grows with its group, so it is never built in memory. Each value is emitted as a
    separate line, and the lines are sorted into document order on write.
    """
    first_labels = df.groupBy(group_col).agg(F.min(label_col).alias("first_label"))
    is_first = F.col(label_col) == F.col("first_label")

    def build_line(position: int, text: Column) -> Column:
        return F.struct(F.lit(position).alias("place"), text.alias("value"))

    def format_json_entry(column: str) -> Column:
        json_object = F.to_json(F.create_map(label_col, column))
        return F.concat(
            F.when(is_first, "").otherwise(","),
            json_object.substr(F.lit(2), F.length(json_object) - 2),
        )

    prefixes = [f"{json.dumps(column)}:{{" for column in value_cols]
    envelope = [
        f"{{{json.dumps(root_key)}:{{{prefixes[0]}",
        *("}," + prefix for prefix in prefixes[1:]),
        "}}}",
    ]
    envelope_lines = [
        build_line(2 * index, F.lit(text)) for index, text in enumerate(envelope)
    ]
    value_lines = [
        build_line(2 * index + 1, format_json_entry(column))
        for index, column in enumerate(value_cols)
    ]
    # Emit the envelope with each group's first row. After a union, Spark may skip the shuffle that colocates the lines.
    lines = F.when(is_first, F.array(*value_lines, *envelope_lines)).otherwise(
        F.array(*value_lines)
    )

    layout = {
        "partition_by": [group_col],
        "sort_by": ["place", label_col],
        "rows_per_file": ONE_FILE,
    }
    table = Table(
        df.sparkSession,
        path,
        f"value STRING, {group_col} STRING",
        file_format="json_document",
        **layout,
    )
    table.replace(
        join_lookup(df, first_labels, [group_col]).select(
            group_col, label_col, F.inline(lines)
        )
    )
