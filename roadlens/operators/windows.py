"""The trip windows shared by the operators.

Every window here partitions by trip and orders by second (NULL first), even
the whole-trip aggregates, so Spark sorts each trip once and every later
window node reuses that order instead of sorting again.
"""

from pyspark.sql import Window, WindowSpec

from roadlens.schema import ORDER, TRIP


def trip_order(key: str = TRIP, order: str = ORDER) -> WindowSpec:
    """Rows of one trip in time order; default frame for offsets like lag."""
    return Window.partitionBy(key).orderBy(order)


def trip_so_far(key: str = TRIP, order: str = ORDER) -> WindowSpec:
    """Running frame: from the trip's first row to the current row."""
    return trip_order(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole_trip(key: str = TRIP, order: str = ORDER) -> WindowSpec:
    """Every row of the trip, evaluated once per trip."""
    return trip_order(key, order).rowsBetween(Window.unboundedPreceding,
                                              Window.unboundedFollowing)
