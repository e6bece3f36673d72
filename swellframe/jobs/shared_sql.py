"""DuckDB SQL fragments shared by the reference queries. They favour readability over performance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

HAS_POSITION = "longitude BETWEEN -180 AND 360 AND latitude BETWEEN -90 AND 90"
EAST_LONGITUDE = "(CASE WHEN longitude < 0 THEN longitude + 360 WHEN longitude = 360 THEN 0 ELSE longitude END)"
VALID_ID = "regexp_full_match(datasource_id, '[a-z0-9_-]{3,80}')"
PEAK_PERIOD = "nullif(tp_packed, -32768) * 0.01::DOUBLE + 10"
CATALOG_PERIOD_PATTERN = r"^P(\d+Y)?(\d+M)?(\d+D)?T?(\d+H)?(\d+M)?(\d+(\.\d+)?S)?$"
LONGITUDE_OFFSETS = "(VALUES (-360), (0), (360)) AS turns(turn)"

CORRECTED_READINGS = """(
    SELECT * FROM observations WHERE time_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, time_utc ORDER BY obs_id DESC) = 1)"""


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null.

    Avoids ``isnan`` because DuckDB 2.0 may evaluate it from Parquet statistics, which exclude NaN.
    """
    return f"(CASE WHEN ({expr})::VARCHAR NOT LIKE '%nan' THEN {expr} END)"


def nan_to_null_columns(*columns: str) -> str:
    """Build a select list that replaces NaN with null in the given columns."""
    return ", ".join(f"{nan_to_null(column)} AS {column}" for column in columns)


def parse_json(expr: str) -> str:
    """Build an expression that parses a string as JSON, returning null if it is invalid."""
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)::JSON"


def parse_time_text(expr: str) -> str:
    """Build an expression that parses a string into a UTC timestamp, returning null if it is invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    )
    offset = rf"regexp_extract({expr}, '[+-]\d\d:\d\d$')"
    offset_minutes = f"coalesce(try_cast({offset}[1:3] AS INT) * 60 + try_cast({offset}[1] || {offset}[5:6] AS INT), 0)"
    local_time = (
        rf"try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {local_time} - to_minutes({offset_minutes}) END)"


def parse_catalog_period(expr: str) -> str:
    """Build an expression that parses a catalog period into an interval, returning null if it is invalid."""
    fields = (
        f"('0' || regexp_extract({expr}, '{CATALOG_PERIOD_PATTERN}', {n})[:-2])::BIGINT"
        for n in (3, 4, 5)
    )
    minutes = "{} * 1440 + {} * 60 + {}".format(*fields)
    return f"CASE WHEN regexp_matches({expr}, '{CATALOG_PERIOD_PATTERN}') THEN to_minutes({minutes}) END"


def geometries(name: str, source_query: str, in_degrees: bool = True) -> str:
    """Build three geometry CTEs from ``source_query``, which must return ``id`` and ``geom`` columns.

    ``<name>`` contains the rows with a valid geometry, ``<name>_positions`` their vertices, and ``<name>_edges``
    their edges. Points are represented as zero-length edges.
    """
    in_range = (
        "p[1] BETWEEN -180 AND 360 AND p[2] BETWEEN -90 AND 90"
        if in_degrees
        else "isfinite(p[1] + p[2])"
    )
    return f"""
    {name} AS (
        SELECT * FROM (
            SELECT *, {parse_json("geom")} ->> 'type' AS geom_type, {parse_json("geom")} -> 'coordinates' AS numbers,
                CASE geom_type WHEN 'Point' THEN [[try_cast(numbers AS DOUBLE[])]]
                    WHEN 'MultiPoint' THEN [try_cast(numbers AS DOUBLE[][])]
                    WHEN 'Polygon' THEN try_cast(numbers AS DOUBLE[][][]) END AS rings
            FROM ({source_query}))
        WHERE NOT contains(numbers::VARCHAR, '"')
            AND list_bool_and([coalesce({in_range}, FALSE) FOR p IN flatten(rings)])
            AND (geom_type != 'Polygon' OR list_bool_and([len(r) >= 4 AND r[1][1:2] = r[-1][1:2] FOR r IN rings]))),
    {name}_positions AS (
        SELECT id, geom_type, ring_no, point_no - 1 AS point_no, p[1] AS x, p[2] AS y
        FROM (SELECT *, unnest(ring) AS p, generate_subscripts(ring, 1) AS point_no
              FROM (SELECT id, geom_type, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
                    FROM {name}))),
    {name}_edges AS (
        SELECT a.id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
        FROM {name}_positions a JOIN {name}_positions b
            ON a.id = b.id AND a.ring_no = b.ring_no AND b.point_no = a.point_no + (a.geom_type = 'Polygon')::INT)"""


def polygon_row(*rings: Sequence[tuple[float, float]]) -> str:
    """Build a single-row polygon query for `geometries` from unclosed rings of vertices."""
    closed_rings = [[list(vertex) for vertex in [*ring, ring[0]]] for ring in rings]
    return f"""SELECT 0 AS id, '{{"type": "Polygon", "coordinates": {closed_rings}}}' AS geom"""


def _side_of_edge(edge: str, x: str, y: str) -> str:
    return f"sign(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def covered_positions(geometry_cte: str, positions: str) -> str:
    """Build a subquery pairing each geometry's ``id`` with every ``(x, y)`` in ``positions`` that it covers."""
    side = _side_of_edge("e", "p.x + turn", "p.y")
    return f"""(
        SELECT DISTINCT e.id, p.x, p.y
        FROM (SELECT DISTINCT x, y FROM {positions}) p, {LONGITUDE_OFFSETS}, {geometry_cte}_edges e
        WHERE p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
        GROUP BY e.id, p.x, p.y, turn
        HAVING bool_or({side} = 0 AND p.x + turn BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2))
            OR count_if((e.y1 > p.y) != (e.y2 > p.y) AND {side} = sign(e.y2 - e.y1)) % 2 = 1)"""


def select_valid_positions(table: str) -> str:
    """Build a subquery selecting a table's valid positions, as input to `covered_positions`."""
    return f"(SELECT longitude AS x, latitude AS y FROM {table} WHERE {HAS_POSITION})"


def intersecting_pairs(left: str, right: str) -> str:
    """Build a subquery returning ``left_id`` and ``right_id`` for each pair of intersecting geometries."""
    return f"""(
        SELECT a.id AS left_id, b.id AS right_id FROM {left}_edges a, {LONGITUDE_OFFSETS}, {right}_edges b
        WHERE least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND greatest(a.y1, a.y2) >= least(b.y1, b.y2)
            AND least(a.x1, a.x2) <= greatest(b.x1, b.x2) + turn AND greatest(a.x1, a.x2) >= least(b.x1, b.x2) + turn
            AND {_side_of_edge("a", "b.x1 + turn", "b.y1")} * {_side_of_edge("a", "b.x2 + turn", "b.y2")} <= 0
            AND {_side_of_edge("b", "a.x1 - turn", "a.y1")} * {_side_of_edge("b", "a.x2 - turn", "a.y2")} <= 0
        UNION SELECT c.id, p.id FROM {covered_positions(left, right + "_positions")} c JOIN {right}_positions p USING (x, y)
        UNION SELECT p.id, c.id FROM {covered_positions(right, left + "_positions")} c JOIN {left}_positions p USING (x, y))"""


def nearest_on_axis(grid: str, coordinate: str, value: str) -> str:
    """Build a subquery returning the grid axis value nearest to ``value``. Ties resolve to the lower value."""
    delta = (
        f"epoch_us(node) - epoch_us({value})"
        if coordinate == "time_utc"
        else f"node - {value}"
    )
    axis = f"(SELECT DISTINCT {coordinate} AS node FROM {grid})"
    return f"(SELECT node FROM {axis} WHERE {value} IS NOT NULL ORDER BY abs({delta}), node LIMIT 1)"


def interpolate_grid(
    points_query: str,
    grid: str,
    targets: Mapping[str, str],
    join_keys: Sequence[str],
    variables: Sequence[str],
) -> str:
    """Build a subquery that linearly interpolates the grid's ``variables`` at each distinct row of ``points_query``.

    ``targets`` maps each interpolated coordinate to the expression for its target value. The coordinates in
    ``join_keys`` must match exactly between the point and the grid cells.
    """
    joins = []
    for n, coordinate in enumerate(targets):
        v, low, high = (
            f"epoch_us({c})" if coordinate == "time_utc" else c
            for c in ("v", "low", "high")
        )
        joins.append(f"""LEFT JOIN (
            WITH steps AS (SELECT node AS low, lead(node) OVER (ORDER BY node) AS high
                           FROM (SELECT DISTINCT {coordinate} AS node FROM {grid})),
                 asked AS (SELECT DISTINCT at{n} AS v FROM placed)
            SELECT v, low AS node, 1::DOUBLE AS weight FROM asked JOIN steps ON v = low
            UNION ALL SELECT v, unnest([low, high]), unnest([{high} - {v}, {v} - {low}]) / ({high} - {low})
            FROM asked JOIN steps ON v > low AND v < high) w{n} ON w{n}.v = p.at{n}""")
    weight = " * ".join(f"w{n}.weight" for n in range(len(targets)))
    conditions = [f"g.{name} = w{n}.node" for n, name in enumerate(targets)] + [
        f"g.{name} = p.{name}" for name in join_keys
    ]
    agg_exprs = (
        f"CASE WHEN count({nan_to_null('g.' + v)}) = count(*) THEN sum(g.{v} * {weight}) END AS {v}"
        for v in variables
    )
    return f"""(
        WITH placed AS (SELECT *, {", ".join(f"{expr} AS at{n}" for n, expr in enumerate(targets.values()))} FROM ({points_query}))
        SELECT p.*, {", ".join(agg_exprs)}
        FROM placed p {" ".join(joins)} LEFT JOIN {grid} g ON {" AND ".join(conditions)} GROUP BY ALL)"""


# Validate forecast cycles in issue order, carrying the archive's timestamps forward from one cycle to the next.
VALIDATED_CYCLES_CTE = """RECURSIVE
    cycles AS (
        SELECT issued, list(time_utc ORDER BY step_no, time_utc) AS sent, row_number() OVER (ORDER BY issued) AS n
        FROM (SELECT DISTINCT issued, step_no, time_utc FROM forecast_grid) GROUP BY issued),
    judged(n, issued, verdict, n_times, n_overlap, archive) AS (
        SELECT 0::BIGINT, NULL::TIMESTAMP, '', 0::BIGINT, 0::BIGINT, list(DISTINCT time_utc) FROM wave_grid
        UNION ALL
        SELECT n, issued,
            CASE WHEN sent != list_sort(sent) THEN 'not_monotonic' WHEN len(overlap) > len(sent) THEN 'too_short'
                 WHEN overlap != sent[1:len(overlap)] THEN 'mismatch' ELSE 'accepted' END AS outcome,
            len(sent), len(overlap), CASE WHEN outcome = 'accepted' THEN list_distinct(archive || sent) ELSE archive END
        FROM (SELECT c.*, archive, list_sort([t FOR t IN archive IF t BETWEEN sent[1] AND sent[-1]]) AS overlap
              FROM judged j JOIN cycles c ON c.n = j.n + 1)),
    newest_accepted AS (
        SELECT * FROM forecast_grid WHERE issued IN (SELECT issued FROM judged WHERE verdict = 'accepted')
        QUALIFY row_number() OVER (PARTITION BY time_utc, latitude, longitude ORDER BY issued DESC) = 1)"""
