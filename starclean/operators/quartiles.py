"""Exact and approximate quartiles over whole columns, and the IQR outlier fences derived from them.

Spark's ``percentile`` collects all distinct values in one task, and ``percentile_approx`` at the
required accuracy sends that task a large sketch from every other task. Instead, ranks are located with
bounded-size histograms: a coarse pass finds the bin (``_Cell``) containing a rank, and that bin is
subdivided until it is small enough. Prices take two or three scans, so the input should be cheap to read.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starclean.domain import IQR_MULTIPLIER

# Maximum rank error of approximate quartiles, as a fraction of the value count.
RANK_ERROR = 0.00005

# The first histogram is log-scaled with _COARSE_CELLS cells per factor of e, covering all doubles in
# under 100,000 cells. Later histograms split a cell into _FINE_CELLS equal-width subcells.
_COARSE_CELLS = 64
_FINE_CELLS = 4_096


def double_literal_sql(value: float | None) -> str:
    """Format a value as a SQL double without losing precision."""
    return "double(NULL)" if value is None else f"double('{value!r}')"


class Quartiles(NamedTuple):
    """A column's value count and quartiles. The quartiles are None if it has no values."""

    n: int
    q1: float | None = None
    q3: float | None = None

    def fences_sql(self, iqr_multiplier: float = IQR_MULTIPLIER) -> tuple[str, str]:
        """Return SQL for the lower and upper fences."""
        return fences_sql(
            double_literal_sql(self.q1), double_literal_sql(self.q3), iqr_multiplier
        )

    def outside_sql(self, value: str, iqr_multiplier: float = IQR_MULTIPLIER) -> str:
        """Return a SQL predicate for values strictly outside the fences. Nulls evaluate to false."""
        lower, upper = self.fences_sql(iqr_multiplier)
        return f"coalesce({value} < {lower} OR {value} > {upper}, false)"


def fences_sql(
    q1: str, q3: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> tuple[str, str]:
    """Return SQL for the lower and upper fences, given SQL expressions for the quartiles."""
    return (
        f"({q1} - {iqr_multiplier}D * ({q3} - {q1}))",
        f"({q3} + {iqr_multiplier}D * ({q3} - {q1}))",
    )


def any_outlier_sql(
    quartiles: Mapping[str, Quartiles], iqr_multiplier: float = IQR_MULTIPLIER
) -> str:
    """Return a SQL predicate for rows where any column is outside its fences."""
    return "({})".format(
        " OR ".join(
            stats.outside_sql(column, iqr_multiplier)
            for column, stats in quartiles.items()
        )
    )


def exact_quartiles(rows: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute each column's exact quartiles using linear interpolation."""

    def interpolate(bracket: _Bracket) -> float:
        return bracket.below + (bracket.above - bracket.below) * bracket.fraction

    brackets_by_column = _bracket_quartiles(rows, columns, rank_error=0)
    return {
        column: Quartiles(n, *map(interpolate, brackets))
        for column, (n, brackets) in brackets_by_column.items()
    }


def approximate_quartiles(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, Quartiles]:
    """Approximate each column's quartiles with observed values within ``RANK_ERROR`` of the true ranks."""
    brackets_by_column = _bracket_quartiles(rows, columns, RANK_ERROR)
    return {
        column: Quartiles(n, *(bracket.below for bracket in brackets))
        for column, (n, brackets) in brackets_by_column.items()
    }


class _Bracket(NamedTuple):
    """The values on either side of a quartile, and the interpolation fraction between them."""

    below: float
    above: float
    fraction: float


class _Cell(NamedTuple):
    """A histogram bin containing ``size`` values of a column, from ``low`` to ``high`` inclusive."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    size: int | None = None


def _bracket_quartiles(
    rows: DataFrame, columns: Sequence[str], rank_error: float
) -> dict[str, tuple[int, list[_Bracket]]]:
    """Return each column's value count and, if it has any values, the brackets around both quartiles."""
    log_bin_sql = f"floor(signum(value) * log1p(abs(value)) * {_COARSE_CELLS})"
    coarse_cells = _subdivide_cells(
        rows, [_Cell(column) for column in columns], log_bin_sql
    )
    counts = {
        root_cell.column: sum(cell.size for cell in cells)
        for root_cell, cells in coarse_cells.items()
    }
    positions = {
        column: [(n - 1) * 0.25, (n - 1) * 0.75] if n else []
        for column, n in counts.items()
    }
    rank_locations = {
        (column, rank): _locate_rank(coarse_cells[_Cell(column)], rank)
        for column, target_positions in positions.items()
        for rank in (
            *map(math.floor, target_positions),
            *map(math.ceil, target_positions),
        )
    }

    def needs_refinement(cell: _Cell) -> bool:
        return cell.low < cell.high and cell.size > rank_error * counts[cell.column]

    while cells_to_refine := sorted(
        {cell for cell, _ in rank_locations.values() if needs_refinement(cell)}
    ):
        subcells = _subdivide_cells(
            rows,
            cells_to_refine,
            f"floor((value - low) / (high - low) * {_FINE_CELLS})",
        )
        rank_locations = {
            target: _locate_rank(subcells.get(cell, [cell]), rank)
            for target, (cell, rank) in rank_locations.items()
        }

    def get_bracket(column: str, position: float) -> _Bracket:
        (lower_cell, _), (upper_cell, _) = (
            rank_locations[column, math.floor(position)],
            rank_locations[column, math.ceil(position)],
        )
        return _Bracket(lower_cell.low, upper_cell.low, position % 1)

    return {
        column: (
            counts[column],
            [get_bracket(column, position) for position in positions[column]],
        )
        for column in columns
    }


def _subdivide_cells(
    rows: DataFrame, cells: Sequence[_Cell], bin_sql: str
) -> dict[_Cell, list[_Cell]]:
    """Split all cells in a single scan and return each cell's non-empty subcells in ascending order."""
    ranges = [
        (
            f"double({cell.column})",
            double_literal_sql(cell.low),
            double_literal_sql(cell.high),
        )
        for cell in cells
    ]
    structs_sql = ", ".join(
        f"struct({cell_index} AS cell, {value} AS value, {low} AS low, {high} AS high)"
        for cell_index, (value, low, high) in enumerate(ranges)
    )
    histogram = (
        rows.filter(
            " OR ".join(
                f"{value} BETWEEN {low} AND {high}" for value, low, high in ranges
            )
        )
        .selectExpr(f"inline(array({structs_sql}))")
        .filter("value BETWEEN low AND high")
        .groupBy("cell", expr(f"{bin_sql} AS piece"))
        .agg(F.min("value"), F.max("value"), count("*"))
    )
    subcells = defaultdict(list)
    for cell_index, _, low, high, size in histogram.collect():
        subcells[cell_index].append(_Cell(cells[cell_index].column, low, high, size))
    return {cell: sorted(subcells[cell_index]) for cell_index, cell in enumerate(cells)}


def _locate_rank(cells: Sequence[_Cell], rank: int) -> tuple[_Cell, int]:
    """Return the cell containing a zero-based rank, and the rank's offset within that cell."""
    for cell in cells:
        if rank < cell.size:
            return cell, rank
        rank -= cell.size
    raise RuntimeError("the input changed between two scans; checkpoint it first")
