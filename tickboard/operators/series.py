"""Skew-resistant window functions.

``Window.partitionBy(pair)`` sends a pair's whole history to one task, and fixed time buckets do
not help when quotes are concentrated in the seconds before a close. A :class:`Series` instead
range-partitions the rows into slices of about equal size. A boundary can fall between keys, within
a key or within one millisecond. Windows run per key and slice, and the small amount of state
needed from other slices is propagated separately.

Slice boundaries come from a small sample, as they do for Spark's own sort. They only affect load
balancing: every row is processed, and the results are the same for any boundaries.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickboard.functions.rows import pushdown_barrier

SLICE_COLUMN = "_slice"

# Capping the slice count bounds the amount of state exchanged between slices.
MAX_SLICES = 32_768
_ROWS_PER_SLICE = 1_000_000
_SAMPLES_PER_SLICE = 256
_MAX_SAMPLES = 16 * MAX_SLICES


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's rows that can be computed per slice and then merged."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    frame_end: int = -1

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        """Apply the aggregate to ``value`` as a window function."""
        frame = window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        return self.aggregate(value).over(frame)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the key's preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(F.sum, _null_safe_add, value)


def sum_overall(value: Column) -> RunningAggregate:
    """Sum ``value`` over all the key's rows."""
    return RunningAggregate(F.sum, _null_safe_add, value, Window.unboundedFollowing)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum non-null value over the key's preceding rows."""
    return RunningAggregate(F.max, F.greatest, value)


def min_before(value: Column) -> RunningAggregate:
    """Take the minimum non-null value over the key's preceding rows."""
    return RunningAggregate(F.min, F.least, value)


class Series:
    """Rows sorted by ``order_cols`` within ``keys``, nulls first, and split into balanced slices.

    ``order_cols`` must uniquely identify each row within a key. Without keys, all rows form one
    series. The constructor scans the key and order columns twice, so checkpoint an input that is
    expensive to compute.

    Args:
        source: The input before aggregation, scanned instead of ``rows`` when ``rows`` is the
            result of grouping it by ``keys`` and ``order_cols``.
        weight: Factor by which to shrink slices, for operations that use more memory per row.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        source: DataFrame | None = None,
        weight: int = 1,
    ):
        self.keys = list(keys)
        self.order = list(order_cols)
        position = F.struct(*keys, *order_cols).alias("_position")
        with_position = rows.select("*", position)
        self._points_type = ArrayType(with_position.schema["_position"].dataType)
        positions = (rows if source is None else source).select(position)
        sample, self._stride = _sample(positions, keys, weight)
        boundaries = sample[self._stride - 1 :: self._stride]
        self._sample = [point.position for point in sample]
        self._n_slices = len(boundaries) + 1
        self._cut_keys = sorted({boundary.key_hash for boundary in boundaries})
        self._cuts = [boundary.position for boundary in boundaries]
        self._rows = self._count_passed(with_position, SLICE_COLUMN, self._cuts)

    @property
    def rows(self) -> DataFrame:
        """The input rows with their slice ID in ``SLICE_COLUMN``."""
        return self._rows.drop("_position")

    @property
    def split_rows(self) -> DataFrame:
        """A subset of :attr:`rows` that includes every key spanning multiple slices."""
        hashes = ", ".join(map(str, self._cut_keys)) or "NULL"
        hashed = self.rows.withColumn("_key_hash", _key_hash(map(F.col, self.keys)))
        return hashed.filter(f"_key_hash IN ({hashes})").drop("_key_hash")

    def reaching_out(
        self, name: str, start: Sequence[Column], end: Sequence[Column]
    ) -> DataFrame:
        """Return rows that affect multiple slices, with the ``first`` and ``last`` ID in ``name``.

        A row affects rows with the same key whose order columns lie between ``start`` and ``end``.
        """
        rows = self._rows
        for bound, values in (("_first", start), ("_last", end)):
            order_cols = [
                value.alias(column) for value, column in zip(values, self.order)
            ]
            with_position = rows.withColumn(
                "_position", F.struct(*self.keys, *order_cols)
            )
            rows = self._count_passed(with_position, bound, self._cuts)
        slice_range = F.struct(
            F.col("_first").alias("first"), F.col("_last").alias("last")
        )
        with_slice_range = rows.select(
            pushdown_barrier(
                *self.rows.drop(SLICE_COLUMN).columns, slice_range.alias(name)
            )
        )
        return with_slice_range.filter(F.col(f"{name}.first") < F.col(f"{name}.last"))

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to one partition per slice, so slice windows need no extra shuffle."""
        return rows.repartitionById(self._n_slices, F.col(SLICE_COLUMN))

    def window(self, descending: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by key and slice."""
        direction = F.desc if descending else F.asc
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(direction, self.order)
        )

    def numbered(self, name: str, descending: bool = False) -> DataFrame:
        """Add a 1-based row number within each key."""
        counted = self.aggregate(descending, **{name: sum_before(F.lit(1))})
        return counted.withColumn(name, F.col(name) + 1)

    def aggregate(
        self, descending: bool = False, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add a column for each running aggregate. ``descending`` reverses the sort order."""
        # This window holds one row per slice.
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(
            F.desc(SLICE_COLUMN) if descending else SLICE_COLUMN
        )
        slice_totals = self.split_rows.groupBy(*self.keys, SLICE_COLUMN).agg(
            *[
                agg.aggregate(agg.value).alias(f"_{name}")
                for name, agg in aggregates.items()
            ]
        )
        carry_over = slice_totals.withColumns(
            {
                f"_{name}": agg.over(f"_{name}", cross_slice_window)
                for name, agg in aggregates.items()
            }
        )

        def merge_partials(name: str, agg: RunningAggregate) -> Column:
            local = agg.over(agg.value, self.window(descending))
            cross_slice = F.col(f"_{name}")
            # A total over all slices already includes this slice's contribution.
            is_total = agg.frame_end == Window.unboundedFollowing
            return (
                F.coalesce(cross_slice, local)
                if is_total
                else agg.merge(local, cross_slice)
            )

        return (
            self.hand_over(carry_over)
            .withColumns(
                {name: merge_partials(name, agg) for name, agg in aggregates.items()}
            )
            .drop(SLICE_COLUMN, *[f"_{name}" for name in aggregates])
        )

    def hand_over(self, notes: DataFrame, to: DataFrame | None = None) -> DataFrame:
        """Broadcast-join per-slice state to the rows of keys that span multiple slices.

        Only the first and last key of a slice can span slices, so at most ``2 * MAX_SLICES`` rows
        are broadcast. Rows of other keys get nulls.

        Args:
            notes: The state to join, with one row per key and slice.
            to: The left side of the join. Defaults to the series' own rows.
        """
        slice_count = F.count("*").over(Window.partitionBy(*self.keys))
        key_aliases = {name: f"_note_{name}" for name in [SLICE_COLUMN, *self.keys]}
        slice_state = (
            notes.withColumn("_parts", slice_count)
            .filter("_parts > 1")
            .withColumnsRenamed(key_aliases)
        )
        join_conditions = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
        ]
        rows = self.distribute(self.rows) if to is None else to
        return rows.join(F.broadcast(slice_state), join_conditions, "left").drop(
            "_parts", *key_aliases.values()
        )

    def with_neighbours(
        self, columns: dict[str, Column], before: int = 0, after: int = 0
    ) -> DataFrame:
        """Add ``columns`` over :meth:`window` that look ``before`` rows back and ``after`` ahead.

        Slices overlap by that many sampled rows, and therefore by at least that many input rows.
        Each row is then kept only in its original slice, whose ID remains in ``SLICE_COLUMN``.
        """
        rows = self._rows
        first_slice = F.col(SLICE_COLUMN)
        last_slice = F.col(SLICE_COLUMN)
        if after:
            upper_bounds = self._sample[self._stride - 1 + after :: self._stride]
            rows = self._count_passed(rows, "_ended", upper_bounds)
            first_slice = F.col("_ended")
        if before:
            sample_indices = range(
                self._stride - before, len(self._sample) + 1 - before, self._stride
            )
            lower_bounds = [self._sample[i] for i in sample_indices if i >= 0]
            rows = self._count_passed(rows, "_started", lower_bounds, operator.ge)
            last_slice = F.col("_started") + (len(sample_indices) - len(lower_bounds))
        overlapping = rows.withColumn("_home", F.col(SLICE_COLUMN)).withColumn(
            SLICE_COLUMN, F.explode(F.sequence(first_slice, last_slice))
        )
        return (
            self.distribute(overlapping)
            .withColumns(columns)
            .filter(F.col(SLICE_COLUMN) == F.col("_home"))
            .drop("_position", "_home", "_started", "_ended")
        )

    def with_previous(self, **values: Column | str) -> DataFrame:
        """Add values from the key's previous row."""
        lags = {
            name: F.lag(value).over(self.window()) for name, value in values.items()
        }
        return self.with_neighbours(lags, before=1).drop(SLICE_COLUMN)

    def with_next(self, **values: Column | str) -> DataFrame:
        """Add values from the key's next row."""
        leads = {
            name: F.lead(value).over(self.window()) for name, value in values.items()
        }
        return self.with_neighbours(leads, after=1).drop(SLICE_COLUMN)

    def _count_passed(
        self,
        rows: DataFrame,
        name: str,
        boundaries: list[str],
        compare: Callable = operator.gt,
    ) -> DataFrame:
        """Count the sorted ``boundaries`` before each row by binary search, one projection per step."""
        rows = rows.withColumn(name, F.lit(0))
        for level in reversed(range(len(boundaries).bit_length())):
            pivots_json = (
                "[" + ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)]) + "]"
            )
            pivot = F.get(
                F.from_json(F.lit(pivots_json), self._points_type), F.col(name)
            )
            next_bit = F.when(compare(F.col("_position"), pivot), 1).otherwise(0)
            rows = rows.withColumn(name, F.col(name) * 2 + next_bit)
        return rows


def compute_lower_medians(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the exact lower median of ``value`` and its non-null count ``n`` per key.

    The lower median is the ``ceil(n / 2)``-th smallest value. It is derived from cumulative counts
    of the distinct values, so no task has to collect all of a key's values.
    """
    values = rows.select(*keys, value).filter(F.col(value).isNotNull())
    value_counts = values.groupBy(*keys, value).agg(F.count("*").alias("copies"))
    frequency = F.col("copies")
    n_below = F.col("below")
    n = F.col("n")
    return (
        Series(value_counts, keys, [value], source=values)
        .aggregate(below=sum_before(frequency), n=sum_overall(frequency))
        .filter((n_below * 2 < n) & ((n_below + frequency) * 2 >= n))
        .select(*keys, value, "n")
    )


def _key_hash(keys: Iterable[Column]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _sample(
    positions: DataFrame, keys: Sequence[str], weight: int
) -> tuple[list[Row], int]:
    """Return a sorted sample of bounded size and the number of sample points per slice."""
    n_rows = positions.count()
    parallelism = positions.sparkSession.sparkContext.defaultParallelism
    n_slices = min(
        MAX_SLICES,
        parallelism * (1 + n_rows * weight // (parallelism * _ROWS_PER_SLICE)),
    )
    sample_size = min(_MAX_SAMPLES, n_slices * _SAMPLES_PER_SLICE)

    def serialize_point(point: Column) -> Column:
        key_hash = _key_hash(point[key] for key in keys)
        return F.struct(F.to_json(point).alias("position"), key_hash.alias("key_hash"))

    sampled = positions.sample(fraction=sample_size / max(n_rows, sample_size), seed=0)
    points = sampled.agg(
        F.transform(F.sort_array(F.collect_set("_position")), serialize_point)
    ).first()[0]
    return points, len(points) // n_slices + 1
