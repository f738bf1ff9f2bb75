"""Exact geospatial neighbour counts that avoid all-pairs comparisons in dense areas.

Locations are converted to 3D Cartesian points, so the poles and the date line need no special
handling, and the points of each label are bucketed into cells. Cell pairs are then classified by
their bounding boxes: pairs out of range are pruned, pairs entirely within range are counted in
bulk, and otherwise both cells are split until one is small enough to compare point by point (Gray
and Moore, "'N-Body' Problems in Statistical Learning", 2000). Only dense cells are ever split.

An id with several locations must still count once. Its location in the densest grid cube is its
main location and is counted like any other. Its extra locations add only the ids that the main
locations miss. Cells therefore also carry the bounding box of their ids' main locations, and a cell
pair whose main locations all match is resolved in bulk too. So is a pair whose ids cannot match
anywhere else, as shown by the bounding boxes of their other locations. Only ids that could be
double-counted are compared point by point.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    zeroifnull,
)

from starsift.functions.places import (
    EARTH_RADIUS_METRES,
    great_circle_metres,
    to_cartesian,
)
from starsift.operators.dedupe import digest
from starsift.operators.reshape import union_all
from starsift.operators.skew import lookup_join, with_group_totals
from starsift.session import shuffle_partitions
from starsift.sources.workspace import materialize

SMALL_CELL_THRESHOLD = 32

_AXES = ("x", "y", "z")
_MAIN_AXES = ("main_x", "main_y", "main_z")
_OTHER_AXES = ("other_x", "other_y", "other_z")
_OTHER_BOUNDS = [f"{end}_{axis}" for axis in _OTHER_AXES for end in ("low", "high")]
_PLACE_COLUMNS = ("latitude", "longitude", "labels")
# Tolerance in metres for cell geometry, well above any floating-point error.
_MARGIN = 1e-4


def count_neighbours(
    places: DataFrame, metres: float, small_cell_threshold: int = SMALL_CELL_THRESHOLD
) -> DataFrame:
    """Return the number of ``neighbours`` per ``id`` and the distance to the ``nearest``, if any.

    Each input row has an ``id``, a ``latitude``, a ``longitude`` and an array of distinct
    ``labels``. Two ids are neighbours if they have locations that share a label and lie within
    ``metres`` of each other.
    """
    chord_radius = (
        2 * EARTH_RADIUS_METRES * math.sin(metres / (2 * EARTH_RADIUS_METRES))
    )
    cube_side = 2 * (chord_radius + _MARGIN)
    sites = materialize(_build_sites(places, cube_side), "sites")
    points = materialize(_build_weighted_points(sites), "points")
    boxes = materialize(_bounding_boxes(points), "boxes")
    pairs = _adjacent_boxes(boxes, cube_side)
    partial_counts = []
    while True:
        classified = materialize(
            _classify_cell_pairs(pairs, chord_radius, small_cell_threshold),
            "cell_pairs",
        )
        compare_pairs, bulk_pairs, split_pairs = (
            classified.filter(col("action") == action).drop("action")
            for action in ("compare", "bulk", "split")
        )
        partial_counts.append(_compare_points(compare_pairs, points, metres))
        if not bulk_pairs.isEmpty():
            partial_counts.append(_count_in_bulk(bulk_pairs, points))
        if split_pairs.isEmpty():
            return _total_per_id(union_all(partial_counts), sites)
        points = materialize(_split_cells(split_pairs, points, boxes), "points")
        boxes = materialize(_bounding_boxes(points), "boxes")
        pairs = _join_pair_rows(split_pairs, boxes, "parent")


def _build_sites(places: DataFrame, cube_side: float) -> DataFrame:
    """Deduplicate the locations and pick the main location of each id.

    Ids that share the same single location get the same ``party`` key and are computed once.
    """
    sites = (
        places.withColumn("labels", sort_array("labels"))
        .distinct()
        .withColumns(dict(zip(_AXES, to_cartesian(col("latitude"), col("longitude")))))
        .withColumn(
            "cube", concat_ws(" ", *(floor(col(axis) / cube_side) for axis in _AXES))
        )
    )
    location = struct(*_PLACE_COLUMNS, "cube")
    id_stats = (
        with_group_totals(sites, ["cube"], crowd=count("*"))
        .groupBy("id")
        .agg(
            count("*").alias("places"),
            max_by(location, struct("crowd", location)).alias("main"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
    )
    party_key = when(col("places") > 1, digest(sites, ["id"])).otherwise(
        digest(sites, _PLACE_COLUMNS)
    )
    is_extra = location != col("main")
    return lookup_join(sites, id_stats, "id").withColumns(
        {"party": party_key, "extra": is_extra}
    )


def _other_place_bounds() -> dict[str, Column]:
    """Return the bounding box of an id's other locations: null if none, exact if only one."""
    location_count, bounds = col("places"), {}
    for axis in _AXES:
        low = col(f"low_{axis}")
        high = col(f"high_{axis}")
        other_coordinate = when(location_count == 2, low + high - col(axis))
        bounds[f"low_other_{axis}"] = other_coordinate.when(location_count > 2, low)
        bounds[f"high_other_{axis}"] = other_coordinate.when(location_count > 2, high)
    return bounds


def _build_weighted_points(sites: DataFrame) -> DataFrame:
    """Build one point per ``party``, location and label, with a weight (``ids``) and a ``cell``.

    Two points count only under the first label they share, as determined by their ``earlier``
    labels. The ``anchor`` is a label of the main location, preferably the point's own. Extra
    locations share a cell only if their main locations have the same anchor and cube.
    Single-location ids never share a cell with multi-location ids.
    """
    main = col("main")
    main_coordinates = to_cartesian(main["latitude"], main["longitude"])
    has_label = array_contains(main["labels"], col("label"))
    anchor = when(has_label, col("label")).otherwise(get(main["labels"], 0))
    main_key = when(col("extra"), to_json(struct("anchor", "main.cube")))
    return (
        sites.withColumns(_other_place_bounds())
        .groupBy(
            "party", "main", "extra", "cube", *_PLACE_COLUMNS, *_AXES, *_OTHER_BOUNDS
        )
        .agg(count("*").alias("ids"))
        .select("*", posexplode("labels").alias("place", "label"))
        .withColumn("earlier", F.slice("labels", 1, col("place")))
        .withColumn("parent", concat_ws(" ", "label", "cube"))
        .withColumns({"anchor": anchor, **dict(zip(_MAIN_AXES, main_coordinates))})
        .withColumn(
            "cell", concat_ws(" ", "parent", main_key, "extra", isnull("low_other_x"))
        )
        .drop("labels", "place", "cube")
    )


def _euclidean_norm(*components: Column) -> Column:
    return sqrt(sum(component * component for component in components))


def _bounding_boxes(points: DataFrame) -> DataFrame:
    boxes = points.groupBy("cell", "parent", "label", "extra", "anchor").agg(
        count("*").alias("size"),
        when(F.min("party") == F.max("party"), F.min("party")).alias("sole_party"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES + _MAIN_AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES + _MAIN_AXES),
        *(F.min(f"low_{axis}").alias(f"low_{axis}") for axis in _OTHER_AXES),
        *(F.max(f"high_{axis}").alias(f"high_{axis}") for axis in _OTHER_AXES),
    )
    edge_lengths = (col(f"high_{axis}") - col(f"low_{axis}") for axis in _AXES)
    return boxes.withColumn("diameter", _euclidean_norm(*edge_lengths))


def _as_join_side(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key, struct(*df.drop(key).columns)).toDF(f"{name}_key", name)


def _join_pair_rows(pairs: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Join each (a_key, b_key) pair to the rows with those keys, as structs ``a`` and ``b``."""
    repartitioned = pairs.repartition(
        shuffle_partitions(pairs.sparkSession), "a_key", "b_key"
    )
    return repartitioned.join(_as_join_side(df, key, "a"), "a_key").join(
        _as_join_side(df, key, "b"), "b_key"
    )


def _adjacent_boxes(boxes: DataFrame, cube_side: float) -> DataFrame:
    """Pair each box with the boxes of the same label in every grid cube within range."""
    expanded = boxes
    for axis in _AXES:
        first_cube = floor(col(f"low_{axis}") / cube_side - 0.5)
        last_cube = floor(col(f"high_{axis}") / cube_side + 0.5)
        expanded = expanded.withColumn(axis, explode(sequence(first_cube, last_cube)))
    expanded = expanded.withColumn("parent", concat_ws(" ", "label", *_AXES)).drop(
        *_AXES
    )
    same_cube = col("a_key") == col("b_key")
    return _as_join_side(expanded, "parent", "a").join(
        _as_join_side(boxes, "parent", "b"), same_cube
    )


def _distance_bounds(
    a_axes: tuple[str, ...], b_axes: tuple[str, ...]
) -> tuple[Column, Column]:
    """Return the minimum and maximum distance between boxes ``a`` and ``b`` on the given axes."""
    a = col("a")
    b = col("b")
    axis_pairs = zip(a_axes, b_axes)
    gaps = [
        (a[f"low_{x}"] - b[f"high_{y}"], b[f"low_{y}"] - a[f"high_{x}"])
        for x, y in axis_pairs
    ]
    min_distance = _euclidean_norm(
        *(greatest(*axis_gaps, lit(0.0)) for axis_gaps in gaps)
    )
    return min_distance, _euclidean_norm(*(least(*axis_gaps) for axis_gaps in gaps))


def _other_places_out_of_range(chord_radius: float) -> Column:
    """Check that no id in ``a`` can match an id in ``b`` through either one's other locations."""
    a_has_no_others = isnull("a.low_other_x")
    b_has_no_others = isnull("b.low_other_x")
    limit = chord_radius + _MARGIN
    return (
        (a_has_no_others | (_distance_bounds(_OTHER_AXES, _AXES)[0] > limit))
        & (b_has_no_others | (_distance_bounds(_AXES, _OTHER_AXES)[0] > limit))
        & (
            a_has_no_others
            | b_has_no_others
            | (_distance_bounds(_OTHER_AXES, _OTHER_AXES)[0] > limit)
        )
    )


def _classify_cell_pairs(
    pairs: DataFrame, chord_radius: float, small_cell_threshold: int
) -> DataFrame:
    a, b = col("a"), col("b")
    min_distance, max_distance = _distance_bounds(_AXES, _AXES)
    # The nearest-neighbour search can skip well-separated cells: a point's own cell has a
    # neighbour at least as close.
    is_separated = (a["cell"] != b["cell"]) & (
        min_distance >= greatest(a["diameter"], b["diameter"])
    )
    counts_once = (~a["extra"] & ~b["extra"]) | _other_places_out_of_range(chord_radius)
    action = (
        when(least(a["size"], b["size"]) <= small_cell_threshold, "compare")
        .when(
            (max_distance < chord_radius - _MARGIN) & is_separated & counts_once, "bulk"
        )
        .otherwise("split")
    )
    is_same_id = a["extra"] & coalesce(a["sole_party"] == b["sole_party"], lit(False))
    has_multiple_parties = a["sole_party"].isNull() & b["sole_party"].isNull()
    _, max_main_distance = _distance_bounds(_MAIN_AXES, _MAIN_AXES)
    main_locations_match = (a["anchor"] == b["anchor"]) & (
        max_main_distance < chord_radius - _MARGIN
    )
    is_redundant = (
        (a["extra"] | b["extra"])
        & is_separated
        & main_locations_match
        & has_multiple_parties
    )
    can_prune = is_same_id | coalesce(is_redundant, lit(False))
    return pairs.filter((min_distance <= chord_radius + _MARGIN) & ~can_prune).select(
        a["cell"].alias("a_key"), b["cell"].alias("b_key"), action.alias("action")
    )


def _split_cells(pairs: DataFrame, points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Split the paired cells' points by octant, or by hash if the box has near-zero diameter."""
    dense_boxes = boxes.join(pairs, col("cell") == col("a_key"), "semi")
    dense_boxes = dense_boxes.drop("parent", "anchor", *_OTHER_BOUNDS)
    upper_half_flags = (
        2 * col(axis) > col(f"low_{axis}") + col(f"high_{axis}") for axis in _AXES
    )
    octant = sum(flag.cast("int") * 2**bit for bit, flag in enumerate(upper_half_flags))
    child_index = when(col("diameter") > _MARGIN, octant).otherwise(
        pmod(F.hash(*points.columns), 8)
    )
    return (
        lookup_join(points, dense_boxes, ["cell", "label", "extra"])
        .withColumns(
            {"parent": col("cell"), "cell": concat("cell", child_index.cast("string"))}
        )
        .select(*points.columns)
    )


def _metres_between(a: Column, b: Column) -> Column:
    return great_circle_metres(
        a["latitude"], a["longitude"], b["latitude"], b["longitude"]
    )


def _compare_points(pairs: DataFrame, points: DataFrame, metres: float) -> DataFrame:
    a, b = col("a"), col("b")
    other_id_count = b["ids"] - (a["party"] == b["party"]).cast("int")
    is_extra = a["extra"] | b["extra"]
    main_locations_match = arrays_overlap(a["main"]["labels"], b["main"]["labels"]) & (
        _metres_between(a["main"], b["main"]) <= metres
    )
    points = points.drop(
        "parent", "label", "anchor", *_AXES, *_MAIN_AXES, *_OTHER_BOUNDS
    )
    return (
        _join_pair_rows(pairs, points, "cell")
        .filter((other_id_count > 0) & ~arrays_overlap(a["earlier"], b["earlier"]))
        .select(
            a["party"].alias("party"),
            when(is_extra, b["party"]).alias("other"),
            when(is_extra & main_locations_match, 0)
            .otherwise(other_id_count)
            .alias("found"),
            _metres_between(a, b).alias("metres"),
        )
        .filter(col("metres") <= metres)
    )


def _count_in_bulk(pairs: DataFrame, points: DataFrame) -> DataFrame:
    cell_totals = points.groupBy("cell", "earlier").agg(F.sum("ids").alias("ids"))
    in_range_counts = (
        lookup_join(pairs, cell_totals.toDF("b_key", "theirs", "found"), "b_key")
        .groupBy(col("a_key").alias("cell"), "theirs")
        .agg(F.sum("found").alias("found"))
    )
    neighbour_counts = (
        in_range_counts.join(cell_totals, "cell")
        .filter(~arrays_overlap("earlier", "theirs"))
        .groupBy("cell", "earlier")
        .agg(F.sum("found").alias("found"))
    )
    return lookup_join(points, neighbour_counts, ["cell", "earlier"]).select(
        "party", "found"
    )


def _total_per_id(partial_counts: DataFrame, sites: DataFrame) -> DataFrame:
    # Extra locations can match the same party several times; take the max to count it once.
    neighbour_count = when(isnull("other"), F.sum("found")).otherwise(F.max("found"))
    totals = (
        partial_counts.groupBy("party", "other")
        .agg(neighbour_count.alias("found"), F.min("metres").alias("metres"))
        .groupBy("party")
        .agg(F.sum("found").alias("found"), F.min("metres").alias("nearest"))
    )
    return lookup_join(sites.filter(~col("extra")), totals, "party", "left").select(
        "id", zeroifnull("found").alias("neighbours"), "nearest"
    )
