"""Unpivoting per-pollutant columns into rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def stack(row_mappings: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator for `select` that yields one row per mapping, with its keys as columns.

    Use it after an aggregation to get long-format output while shuffling only wide-format rows.
    """
    structs = (
        struct(*(value.alias(name) for name, value in row.items()))
        for row in row_mappings
    )
    return inline(array(*structs))
