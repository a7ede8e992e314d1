"""Point-in-polygon spatial join (strict containment), implemented as an equi-join.

Containment uses ray casting: a point is inside a polygon if an eastward ray from it crosses the boundary
an odd number of times and the point lies on no edge. Crossing counts are additive, so rings are split
into small chunks of edges, and a point is tested only against the chunks that span its y coordinate.
A polygon with a million vertices therefore costs no more per point than a small one, and is
distributed across many rows and tasks.

Chunks and points are joined on grid cells. Each polygon is assigned a grid based on its size: cells are at
least as wide as the polygon and at least as tall as its average chunk. A chunk therefore maps to only
a few cells on average, whether the layer contains very small polygons, very large ones or both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from isohyet.functions.sqltext import (
    double_literal,
    named,
    quoted,
    quoted_list,
    with_sql_columns,
)
from isohyet.operators.lookups import Lookup
from isohyet.operators.polygons import WGS84
from isohyet.workspace import materialize

EDGES_PER_CHUNK = 16

# Cell sizes are powers of 4 starting at 4^-16, which keeps the number of distinct grids small.
_CELL_SIZE_RATIO = 4
_MIN_CELL_SIZE_EXPONENT = -16

_GRID_COLUMNS = ["_cell_width", "_cell_height"]
_CELL_COLUMNS = [*_GRID_COLUMNS, "_cell_x", "_cell_y"]


def with_point_columns(
    df: DataFrame, longitude: str = "longitude", latitude: str = "latitude"
) -> DataFrame:
    """Add a WGS84 point as ``x``, ``y`` and ``crs``, plus an ``in_range`` flag for valid longitude and latitude."""
    x, y = quoted(longitude), quoted(latitude)
    in_range = f"{x} BETWEEN -180 AND 180 AND {y} BETWEEN -90 AND 90"
    return with_sql_columns(
        df, {"x": x, "y": y, "crs": f"'{WGS84}'", "in_range": in_range}
    )


def find_containing_polygons(
    points_df: DataFrame, polygons_df: DataFrame, id_col: str
) -> DataFrame:
    """Return one row per point and containing polygon, with the point's id and the polygon's attributes.

    ``points_df`` must have a unique ``id_col``, plus ``x`` and ``y``. ``polygons_df`` must have ``rings`` in
    the same CRS, and its other columns together must uniquely identify a polygon.
    """
    attribute_cols = [name for name in polygons_df.columns if name != "rings"]
    chunks_df = _split_into_edge_chunks(
        _with_grid(polygons_df, attribute_cols), attribute_cols
    )
    grid_aggs = {"grids": f"collect_set(struct({quoted_list(_GRID_COLUMNS)}))"}
    cell_lookup = Lookup(
        _index_chunks_by_cell(chunks_df),
        _CELL_COLUMNS,
        unique_keys=False,
        figures=grid_aggs,
    )
    joined_df = cell_lookup.attach(
        _index_points_by_cell(points_df, id_col, cell_lookup.figures.grids),
        id_col,
        how="inner",
    )
    candidates_df = joined_df.filter(
        "_y BETWEEN _run_bottom AND _run_top AND _x BETWEEN _polygon_left AND _run_right"
    )
    return _strictly_inside(candidates_df, [id_col, *attribute_cols])


def left_join_within(
    points_df: DataFrame, polygons_df: DataFrame, id_col: str
) -> DataFrame:
    """Return :func:`find_containing_polygons`, plus one row with null attributes for each unmatched point.

    A left join would shuffle all matches of a point to one task; the anti-join processes each point once.
    """
    matched_df = materialize(find_containing_polygons(points_df, polygons_df, id_col))
    unmatched_df = points_df.select(id_col).join(
        matched_df.select(id_col).distinct(), id_col, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _with_grid(polygons_df: DataFrame, attribute_cols: list[str]) -> DataFrame:
    """Add each polygon's minimum x coordinate and its grid cell size."""
    coords_df = polygons_df.selectExpr(
        "*", "flatten(rings).x AS _xs", "flatten(rings).y AS _ys"
    )
    width = "array_max(_xs) - array_min(_xs)"
    height = "array_max(_ys) - array_min(_ys)"
    edge_heights = (
        "zip_with(_ys, slice(_ys, 2, size(_ys)), (y1, y2) -> coalesce(abs(y2 - y1), 0))"
    )
    mean_edge_height = f"try_divide(aggregate({edge_heights}, 0D, (total, edge) -> total + edge), size(_ys))"
    grid_exprs = {
        "_polygon_left": "array_min(_xs)",
        "_cell_width": _cell_size_sql(width),
        "_cell_height": _cell_size_sql(
            f"least({EDGES_PER_CHUNK} * {mean_edge_height}, {height})"
        ),
    }
    return coords_df.select(*attribute_cols, "rings", *named(grid_exprs))


def _cell_size_sql(length: str) -> str:
    """Return SQL for the smallest allowed cell size that is at least ``length``."""
    return f"pow({_CELL_SIZE_RATIO}, greatest(ceil(log({_CELL_SIZE_RATIO}, {length})), {_MIN_CELL_SIZE_EXPONENT}))"


def _split_into_edge_chunks(
    polygons_df: DataFrame, attribute_cols: list[str]
) -> DataFrame:
    """Return one row per edge chunk, with its vertex coordinates and bounds. Consecutive chunks share a vertex."""
    chunk_starts = f"sequence(1, size(ring) - 1, {EDGES_PER_CHUNK})"
    ring_chunks = (
        f"transform({chunk_starts}, start -> slice(ring, start, {EDGES_PER_CHUNK + 1}))"
    )
    polygon_chunks = f"flatten(transform(filter(rings, ring -> size(ring) > 1), ring -> {ring_chunks}))"
    chunk_exprs = {
        "_xs": "_run.x",
        "_ys": "_run.y",
        "_run_right": "array_max(_run.x)",
        "_run_bottom": "array_min(_run.y)",
        "_run_top": "array_max(_run.y)",
    }
    chunks_df = polygons_df.selectExpr("*", f"explode({polygon_chunks}) AS _run")
    return chunks_df.select(
        *attribute_cols, "_polygon_left", *_GRID_COLUMNS, *named(chunk_exprs)
    )


def _index_chunks_by_cell(chunks_df: DataFrame) -> DataFrame:
    """Replicate each chunk to every grid cell from which a point's ray could intersect it."""
    x_indices = (
        "sequence(floor(_polygon_left / _cell_width), floor(_run_right / _cell_width))"
    )
    y_indices = (
        "sequence(floor(_run_bottom / _cell_height), floor(_run_top / _cell_height))"
    )
    return chunks_df.selectExpr(
        "*", f"explode({x_indices}) AS _cell_x", f"explode({y_indices}) AS _cell_y"
    )


def _index_points_by_cell(
    points_df: DataFrame, id_col: str, grids: list[tuple[float, float]]
) -> DataFrame:
    """Assign each point to its cell in every grid that the layer uses. An empty layer uses a placeholder grid."""
    cell_sizes = ", ".join(
        f"struct({double_literal(w)}, {double_literal(h)})"
        for w, h in sorted(grids) or [(1, 1)]
    )
    grid_expr = f"inline(array({cell_sizes})) AS ({quoted_list(_GRID_COLUMNS)})"
    per_grid_df = points_df.selectExpr(quoted(id_col), "x AS _x", "y AS _y", grid_expr)
    return per_grid_df.selectExpr(
        "*", "floor(_x / _cell_width) AS _cell_x", "floor(_y / _cell_height) AS _cell_y"
    )


def _strictly_inside(candidates_df: DataFrame, pair: list[str]) -> DataFrame:
    """Reduce candidate point-chunk rows to the point-polygon pairs that pass the ray-casting test."""
    x1 = "_xs[_edge - 1]"
    y1 = "_ys[_edge - 1]"
    x2 = "_xs[_edge]"
    y2 = "_ys[_edge]"
    ray_may_intersect = f"_y BETWEEN least({y1}, {y2}) AND greatest({y1}, {y2}) AND _x <= greatest({x1}, {x2})"
    edges_df = candidates_df.selectExpr(
        "*", "explode(sequence(1, size(_xs) - 1)) AS _edge"
    ).filter(ray_may_intersect)

    # Positive if the point lies to the left of the edge, zero if it is collinear with the edge.
    cross_product = f"(({x2} - {x1}) * (_y - {y1}) - ({y2} - {y1}) * (_x - {x1}))"
    agg_exprs = {
        "_crossings": f"count_if(({y1} > _y) != ({y2} > _y) AND ({cross_product} > 0) = ({y2} > {y1}))",
        "_on_edge": f"bool_or({cross_product} = 0 AND _x >= least({x1}, {x2}))",
    }
    return (
        edges_df.groupBy(*pair)
        .agg(*named(agg_exprs))
        .filter("_crossings % 2 = 1 AND NOT _on_edge")
        .select(*pair)
    )
