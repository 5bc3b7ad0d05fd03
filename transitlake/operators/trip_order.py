"""Values of the stops before each stop, in trip order.

A trip has a few dozen stops, so it is one window. Rows whose trip key has a NULL part are
another matter: they all fall into a few groups, and such a group may hold a third of the table.
They are scanned in steps that spread over many tasks. Rows of one stop, time and station form a
cell. Each cell is summed up by its last values; the cells of a group, few because a network has
few stops, are put in order and carry these values on; and each row then looks back within its
own cell and, at the cell's start, to what was carried there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.schema import DEPARTURE, MEASURES, TRIP

#: Order of stops within a trip; the measures, and then extra columns, settle ties.
PLACE = ["Stop_Sequence_Number", DEPARTURE, "Station_Name"]


def _nulls_first(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def _look_back(column: str, window, known: bool) -> Column:
    """The value of the row before, or with `known` the last one before that is not NULL."""
    if known:
        return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.lag(column).over(window)


def with_earlier_values(
    df: DataFrame, columns: dict[str, str], known: bool = False, by: Sequence[str] = TRIP, ties: Sequence[str] = ()
) -> DataFrame:
    """`df` with new columns, by name, that hold another column's value at the row before in its trip.

    With `known`, they hold the last earlier value that is not NULL. Stops go by sequence number,
    then departure time, station name, measures and `ties`, NULLs first and text by code point.
    Columns that `df` lacks are skipped in the order. Rows without a predecessor get NULL. The
    rows of one group that also share stop, time and station are still one task.
    """
    place = [c for c in PLACE if c in df.columns]
    within = [c for c in [*MEASURES, *ties] if c in df.columns]
    complete = F.lit(True)
    for c in by:
        complete = complete & F.col(c).isNotNull()

    trip = Window.partitionBy(*by).orderBy(*_nulls_first([*place, *within]))
    ordinary = df.where(complete).withColumns({new: _look_back(c, trip, known) for new, c in columns.items()})

    # Struct fields compare NULL as equal and as smallest, which is the order of the window.
    rest = df.where(~complete).withColumn("_cell", F.struct(*by, *place))
    order = F.struct(*within, *columns.values()) if within else F.struct(*columns.values())
    last = {new: F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order) if known else order) for new, c in columns.items()}
    sums = rest.groupBy("_cell").agg(*(v.alias(new) for new, v in last.items()))
    group = Window.partitionBy(*(F.col(f"_cell.{c}") for c in by)).orderBy("_cell")
    carried = sums.select("_cell", *(_look_back(new, group, known).alias(f"_carried_{new}") for new in columns))
    cell = Window.partitionBy("_cell").orderBy(*_nulls_first([*within, *(c for c in columns.values() if c not in within)]))
    looked = rest.withColumns({new: _look_back(c, cell, known) for new, c in columns.items()} | {"_at": F.row_number().over(cell)})
    joined = looked.join(carried, "_cell")
    first = F.col("_at") == 1
    filled = {new: F.coalesce(new, f"_carried_{new}") if known else F.when(first, F.col(f"_carried_{new}")).otherwise(F.col(new)) for new in columns}
    return ordinary.unionByName(joined.withColumns(filled).select(*ordinary.columns))
