"""Exact nearest neighbor search for low-dimensional points in the unit cube.

Adjacent points on a Z-order curve give an upper bound on each point's search radius. Candidates are then found
with an equi-join on grid cells about the size of that radius. Dense regions use fine grids and outliers use coarse
ones, so the number of candidates grows linearly with the number of points rather than quadratically.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.functions.vectors import squared_distance
from agrilake.operators.joins import lookup
from agrilake.operators.ranking import number_rows, top_per_key
from agrilake.operators.reuse import materialize

FINEST_LEVEL = 40
CURVE_SEGMENT_ROWS = 4096


def _cell(coordinate: Column, level: Column | int) -> Column:
    """Return the cell index along one axis of a grid with 2^level cells per unit."""
    return F.floor(coordinate * F.pow(F.lit(2.0), level))


def _z_order(axes: Sequence[Column]) -> list[Column]:
    """Return the Z-order key as two bigints. Parsing binary digits in base 2^d spaces them d bits apart."""
    bits = 62 // len(axes)

    def interleave_bits(values: list[Column]) -> Column:
        spread_bits = [
            F.conv(F.bin(value), 2 ** len(axes), 10).cast("bigint") for value in values
        ]
        return reduce(
            add, [F.shiftleft(word, shift) for shift, word in enumerate(spread_bits)]
        )

    cells = [_cell(axis, 2 * bits - 1) for axis in axes]
    return [
        interleave_bits([F.shiftright(c, bits) for c in cells]),
        interleave_bits([c % 2**bits for c in cells]),
    ]


def _search_balls(
    candidates: DataFrame, axes: Sequence[str], num_neighbors: int
) -> DataFrame:
    """Return a squared radius (`reach`) covering `num_neighbors` neighbors and a grid level per distinct position."""
    position = [F.col(axis) for axis in axes]
    z_ordered = number_rows(candidates, [*_z_order(position), *axes], "curve_position")
    window = Window.partitionBy(
        F.expr(f"curve_position div {CURVE_SEGMENT_ROWS}")
    ).orderBy("curve_position")
    offsets = [offset for offset in range(-num_neighbors, num_neighbors + 1) if offset]
    max_distance = F.lit(float(len(axes)))
    distances = [
        F.coalesce(
            squared_distance(
                position, [F.lag(axis, offset).over(window) for axis in axes]
            ),
            max_distance,
        )
        for offset in offsets
    ]
    radii = z_ordered.withColumn(
        "reach", F.sort_array(F.array(*distances))[num_neighbors - 1]
    ).filter(F.col("copy") == 1)
    level = F.least(F.floor(-F.log2("reach") / 2), F.lit(FINEST_LEVEL)).cast("int")
    return radii.select(*axes, "reach", level.alias("level"))


def _candidates_within_radius(
    candidates: DataFrame, radii: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Pair each position with every candidate within its search radius by joining on the overlapping grid cells."""
    levels = [row.level for row in radii.select("level").distinct().collect()]
    level = F.col("level")
    cell_cols = {axis: f"cell_{axis}" for axis in axes}
    grid_index = candidates.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    ).select(
        level,
        F.col("id").alias("neighbor_id"),
        F.struct(*axes).alias("neighbor"),
        *[
            _cell(F.col(axis), level).alias(cell_col)
            for axis, cell_col in cell_cols.items()
        ],
    )

    # Pad the radius so that rounding errors cannot exclude a candidate exactly on the boundary.
    radius = F.sqrt("reach") * (1 + 1e-9) + 1e-15
    for axis, cell_col in cell_cols.items():
        low = F.greatest(F.col(axis) - radius, F.lit(0.0))
        high = F.least(F.col(axis) + radius, F.lit(1.0))
        radii = radii.withColumn(
            cell_col, F.explode(F.sequence(_cell(low, level), _cell(high, level)))
        )

    distance = squared_distance(
        [F.col(axis) for axis in axes], [F.col("neighbor")[axis] for axis in axes]
    )
    matches = lookup(grid_index, radii, ["level", *cell_cols.values()]).filter(
        distance <= F.col("reach")
    )
    return matches.select(*axes, "neighbor_id", distance.alias("distance"))


def nearest_points(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Return each point itself at `neighbor_rank` 1, followed by its `k - 1` nearest neighbors.

    The result has `id`, `neighbor_rank`, `neighbor_id` and the squared `distance`, with ties broken by lowest id.
    Points with identical coordinates share one search, and only the `k` with the lowest ids are used as candidates.
    """
    if not 2 <= len(axes) <= 5:
        raise ValueError("a grid search needs two to five axes")
    self_matches = points.select(
        "id", *aliased_columns(neighbor_rank=1, neighbor_id=F.col("id"), distance=0.0)
    )
    if k < 2:
        return self_matches
    candidates = top_per_key(points.select("id", *axes), axes, ["id"], k, "copy")
    radii = materialize(_search_balls(candidates, axes, k - 1), "balls")

    order_by = ["distance", "neighbor_id"]
    top_per_position = top_per_key(
        _candidates_within_radius(candidates, radii, axes), axes, order_by, k, "_rank"
    )
    matches = lookup(points.select("id", *axes), top_per_position.drop("_rank"), axes)
    neighbors = top_per_key(
        matches.filter(F.col("id") != F.col("neighbor_id")),
        ["id"],
        order_by,
        k - 1,
        "_rank",
    )
    return self_matches.unionByName(
        neighbors.select("id", (F.col("_rank") + 1).alias("neighbor_rank"), *order_by)
    )
