"""Running totals and lag/lead values for groups too large for one window partition.

Rows are range-partitioned by (group, order), so a large group spans many partitions. A window runs
within each partition, and carry-over values from the group's other partitions are joined in. At
most one group crosses each boundary, so the carry-over table has fewer rows than partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.runtime import checkpoint

_RANGE = "_range"


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` within each ``group``. Group columns must not be null."""

    ranged: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> "OrderedRows":
        """Range-partition ``df`` and checkpoint it to keep the sampled boundaries stable."""
        partitioned = df.repartitionByRange(*group, *order).withColumn(
            _RANGE, F.spark_partition_id()
        )
        return cls(checkpoint(partitioned), group, order)

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE)

    def where(self, condition: Column) -> "OrderedRows":
        return replace(self, ranged=self.ranged.where(condition))

    def sum_before(self, **values: Column) -> "OrderedRows":
        """Add a column per keyword with the sum over the group's preceding rows, or 0 if none."""

        def add(local_sum: Column, carried_sum: Column) -> Column:
            return F.coalesce(local_sum, F.lit(0)) + F.coalesce(carried_sum, F.lit(0))

        return self._scan(values, F.asc, summarize=F.sum, fold=F.sum, combine=add)

    def last_before(self, **values: Column) -> "OrderedRows":
        """Add a column per keyword with the previous non-null value in the group."""
        return self._nearest(values, F.asc, F.max_by)

    def first_after(self, **values: Column) -> "OrderedRows":
        """Add a column per keyword with the next non-null value in the group."""
        return self._nearest(values, F.desc, F.min_by)

    def _nearest(
        self, values: dict, direction: Callable, agg_func: Callable
    ) -> "OrderedRows":
        return self._scan(
            values,
            direction,
            summarize=lambda value: agg_func(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            ),
            fold=lambda value: F.last(value, ignorenulls=True),
            combine=F.coalesce,
        )

    def _scan(
        self,
        values: dict[str, Column],
        direction: Callable,
        summarize: Callable,
        fold: Callable,
        combine: Callable,
    ) -> "OrderedRows":
        partition_cols = [_RANGE, *self.group]
        preceding = (Window.unboundedPreceding, -1)
        local_window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, self.order)
        )
        carry_window = Window.partitionBy(*self.group).orderBy(direction(_RANGE))
        carry_cols = {name: f"_carried_{name}" for name in values}

        carry_df = (
            self.ranged.groupBy(*partition_cols)
            .agg(*(summarize(value).alias(name) for name, value in values.items()))
            .select(
                *partition_cols,
                F.row_number().over(carry_window).alias("_piece_no"),
                *(
                    fold(F.col(name))
                    .over(carry_window.rowsBetween(*preceding))
                    .alias(carry_cols[name])
                    for name in values
                ),
            )
            .where("_piece_no > 1")
        )
        results = {
            name: combine(
                fold(value).over(local_window.rowsBetween(*preceding)),
                F.col(carry_cols[name]),
            )
            for name, value in values.items()
        }
        scanned = self.ranged.join(
            F.broadcast(carry_df), partition_cols, "left"
        ).withColumns(results)
        return replace(self, ranged=scanned.drop("_piece_no", *carry_cols.values()))


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: str,
    event_time: str,
    valid_from: str,
    name: str,
) -> DataFrame:
    """Join each event to the latest version of its key with ``valid_from <= event_time``.

    The version's non-key columns are returned in the struct column ``name``, which is null if no
    version matches. A null ``valid_from`` means no lower bound. Events and versions are unioned
    into one timeline and forward-filled, avoiding a many-to-many join on hot keys.
    """
    payload = F.struct(*(col_name for col_name in versions.columns if col_name != on))
    version_starts = versions.select(
        on, F.col(valid_from).alias(event_time), payload.alias("_version")
    )
    timeline = events.unionByName(version_starts, allowMissingColumns=True).withColumn(
        "_is_event", F.isnull("_version")
    )
    ordered = OrderedRows.of(timeline, [on], [event_time, "_is_event"])
    filled = ordered.last_before(**{name: F.col("_version")}).rows
    return filled.where("_is_event").drop("_version", "_is_event")
