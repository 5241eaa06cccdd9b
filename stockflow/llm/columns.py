"""Names for columns that an operator adds for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, *names: str) -> list[str]:
    """The names, each made longer until no column of the table has it in any case."""
    taken = {c.lower() for c in table.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
