"""Exact slicing of a table by row position in a total order, without a global sort.

``ORDER BY ... LIMIT`` sends all selected rows through one task, which does not scale to most of a table. This
module instead finds each boundary row by recursively refining histograms. A slice is then a range filter
between two boundary rows, which is pushed down to the Parquet scan and needs no shuffle.
"""

from __future__ import annotations

import operator
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    shiftright,
    when,
)
from pyspark.sql.types import IntegralType

from matinee.support.frames import union_all
from matinee.support.scratch import materialize
from matinee.support.sizing import compute_task_count

_BUCKET_BITS = 11
_MAX_CANDIDATES = 50_000
_MAX_STORED_SHARE = 1 / 16
_DUPLICATES_PER_TASK = (100_000, 50_000_000)


@dataclass(frozen=True)
class _RowRange:
    """A range of ``size`` consecutive rows, starting at offset ``before``.

    The leading sort columns of these rows equal ``prefix``, and the next one lies within ``bounds``, if known.
    """

    before: int = 0
    size: int = 0
    prefix: tuple = ()
    bounds: tuple | None = None

    def held(self, positions: Iterable[int]) -> list[int]:
        return [
            position
            for position in positions
            if self.before < position <= self.before + self.size
        ]


class _DuplicateRun(NamedTuple):
    """A run of identical rows, from position ``before`` (exclusive) to position ``through`` (inclusive)."""

    values: tuple
    before: int
    through: int


class TotalOrder:
    """Positional access to ``df`` in ascending order of the numeric, non-null ``columns``.

    If rows can tie on these columns, ``df`` must have no other columns. ``bounds_hint`` gives the expected range
    of the first column and saves a scan; values outside it are still handled. Each boundary search continues until
    at most ``max_candidates`` candidate rows remain, regardless of how many rows share a value.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        bounds_hint: tuple[int, int] | None = None,
        max_candidates: int = _MAX_CANDIDATES,
    ):
        self._rows = df
        self._columns = list(columns)
        self._max_candidates = max_candidates
        self._spans = self._divide(df, _RowRange(bounds=bounds_hint))
        self._copies_at: dict[int, _DuplicateRun] = {}
        self.size = sum(row_range.size for row_range in self._spans)

    def slice(self, start: int, stop: int) -> DataFrame:
        """Return the rows from 1-based position ``start`` (exclusive) to ``stop`` (inclusive)."""
        return self.label("slice", {0: (start, stop)}).drop("slice")

    def label(
        self, label_col: str, slices: Mapping[str | int, tuple[int, int]]
    ) -> DataFrame:
        """Return the rows of several disjoint slices in one scan, with each row's slice key in ``label_col``."""
        self.locate(position for bounds in slices.values() for position in bounds)
        conditions, boundary_dfs = {}, []
        for key, (start, stop) in slices.items():
            conditions[key], boundary_duplicates = self._describe(start, stop)
            boundary_dfs += [
                self._repeat(values, count).withColumn(label_col, lit(key))
                for values, count in boundary_duplicates
            ]
        labels = coalesce(
            *(when(condition, key) for key, condition in conditions.items())
        )
        filtered_df = self._rows.filter(
            reduce(operator.or_, conditions.values())
        ).withColumn(label_col, labels)
        return union_all([filtered_df, *boundary_dfs])

    def locate(self, positions: Iterable[int]) -> None:
        """Find the boundary rows at several positions in one search and cache them for later slices."""
        uncached = [
            p for p in set(positions) if 0 < p < self.size and p not in self._copies_at
        ]
        self._copies_at.update(
            self._search(self._rows, self.size, self._spans, uncached)
        )

    def _search(
        self,
        source: DataFrame,
        source_size: int,
        row_ranges: Iterable[_RowRange],
        positions: Sequence[int],
    ) -> Iterator[tuple[int, _DuplicateRun]]:
        """Yield each position with the duplicate run that contains it. ``source`` must contain all ``row_ranges``."""
        for row_range in row_ranges:
            if not (range_positions := row_range.held(positions)):
                continue
            if len(row_range.prefix) == len(self._columns):
                yield from (
                    (
                        p,
                        _DuplicateRun(
                            row_range.prefix,
                            row_range.before,
                            row_range.before + row_range.size,
                        ),
                    )
                    for p in range_positions
                )
                continue
            range_df = self._within(source, row_range)
            if row_range.size <= self._max_candidates:
                yield from _find_runs_at_positions(range_df, row_range, range_positions)
            elif row_range.size <= source_size * _MAX_STORED_SHARE:
                # Materializing a small range is cheaper than rescanning the source for each further histogram.
                materialized_df = materialize(range_df, "span")
                yield from self._search(
                    materialized_df,
                    row_range.size,
                    self._divide(materialized_df, row_range),
                    range_positions,
                )
            else:
                yield from self._search(
                    source,
                    source_size,
                    self._divide(range_df, row_range),
                    range_positions,
                )

    def _within(self, source: DataFrame, row_range: _RowRange) -> DataFrame:
        conditions = [
            col(name) == value for name, value in zip(self._columns, row_range.prefix)
        ]
        if row_range.bounds:
            conditions.append(
                col(self._columns[len(row_range.prefix)]).between(*row_range.bounds)
            )
        return reduce(DataFrame.where, conditions, source.select(*self._columns))

    def _divide(self, df: DataFrame, row_range: _RowRange) -> list[_RowRange]:
        """Split a range into at most a few thousand subranges, using a histogram of the first column after its prefix."""
        name = self._columns[len(row_range.prefix)]
        histogram = df.groupBy(_bucket(df, name, row_range.bounds)).agg(
            F.count("*"), F.min(name), F.max(name)
        )
        subranges, offset = [], row_range.before
        for _, size, low, high in sorted(histogram.collect()):
            subrange = _RowRange(offset, size, row_range.prefix, (low, high))
            subranges.append(
                replace(subrange, prefix=(*row_range.prefix, low), bounds=None)
                if low == high
                else subrange
            )
            offset += size
        return subranges

    def _describe(
        self, start: int, stop: int
    ) -> tuple[Column, list[tuple[tuple, int]]]:
        """Return a slice's filter condition, plus the values and counts of boundary duplicates to add back."""
        if start >= stop:
            return lit(False), []
        condition, boundary_duplicates = lit(True), []
        if start > 0:
            start_run = self._copies_at[start]
            condition &= self._compare(start_run.values, operator.gt, operator.gt)
            boundary_duplicates.append(
                (start_run.values, min(start_run.through, stop) - start)
            )
        if stop < self.size:
            stop_run = self._copies_at[stop]
            includes_full_run = stop_run.through == stop
            condition &= self._compare(
                stop_run.values,
                operator.lt,
                operator.le if includes_full_run else operator.lt,
            )
            if not includes_full_run and stop_run.before >= start:
                boundary_duplicates.append((stop_run.values, stop - stop_run.before))
        return condition, [
            (values, count) for values, count in boundary_duplicates if count
        ]

    def _compare(
        self, values: tuple, strict_op: Callable, last_column_op: Callable
    ) -> Column:
        """Build a lexicographic comparison column by column, so that Parquet statistics can be used to skip files."""
        *leading, (name, value) = zip(self._columns, values)
        condition = last_column_op(col(name), value)
        for name, value in reversed(leading):
            condition = strict_op(col(name), value) | ((col(name) == value) & condition)
        return condition

    def _repeat(self, values: tuple, count: int) -> DataFrame:
        spark = self._rows.sparkSession
        dtypes = dict(self._rows.dtypes)
        columns = (
            lit(value).cast(dtypes[name]).alias(name)
            for name, value in zip(self._columns, values)
        )
        return spark.range(
            0, count, 1, compute_task_count(spark, count, *_DUPLICATES_PER_TASK)
        ).select(*columns)


def _find_runs_at_positions(
    candidates: DataFrame, row_range: _RowRange, positions: Iterable[int]
) -> Iterator[tuple[int, _DuplicateRun]]:
    """Collect and sort a small range on the driver, and yield each position with its duplicate run."""
    sorted_rows = sorted(zip(*candidates.toArrow().to_pydict().values()))
    for position in positions:
        values = sorted_rows[position - row_range.before - 1]
        run_start = bisect_left(sorted_rows, values)
        run_stop = bisect_right(sorted_rows, values)
        yield position, _DuplicateRun(
            values, row_range.before + run_start, row_range.before + run_stop
        )


def _bucket(df: DataFrame, name: str, bounds: tuple | None) -> Column:
    """Return a bucket number that is non-decreasing in the column's value and separates its minimum and maximum."""
    column = col(name)
    if not isinstance(df.schema[name].dataType, IntegralType):
        median = df.agg(percentile_approx(name, 0.5, 100)).first()[0]
        return when(column < median, 0).when(column == median, 1).otherwise(2)
    low, high = bounds or df.agg(F.min(name), F.max(name)).fillna(0).first()
    shift = max(0, (high - low).bit_length() - _BUCKET_BITS)
    return shiftright(greatest(least(column, lit(high)), lit(low)), shift)
