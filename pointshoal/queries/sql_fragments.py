"""DuckDB SQL fragments shared by the SQL equivalents of several queries."""

SQ_DIST = "(p.x - m.x) * (p.x - m.x) + (p.y - m.y) * (p.y - m.y)"

PARSED_LINES = r"""(
    WITH fields AS (
        SELECT *, list_transform([1, 2], lambda i: try_cast(regexp_extract(split_part(line_text, ',', i),
            '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1) AS DOUBLE)) AS f
        FROM point_lines
    )
    SELECT file_name, line_no, line_text, f[1] AS x, f[2] AS y,
           CASE WHEN regexp_full_match(line_text, '[\x00-\x20]*') THEN 'blank'
                WHEN NOT contains(line_text, ',') THEN 'too_few_fields'
                WHEN isfinite(f[1]) IS NOT TRUE THEN 'bad_x'
                WHEN isfinite(f[2]) IS NOT TRUE THEN 'bad_y' END AS reason
    FROM fields
)"""

VALID_LINE_POINTS = (
    f"(SELECT file_name, line_no, x, y FROM {PARSED_LINES} WHERE reason IS NULL)"
)


def finite_rows_sql(table: str, *required_cols: str) -> str:
    """Build a subquery for the distinct rows with finite coordinates and no nulls in ``required_cols``."""
    conditions = [
        "isfinite(x)",
        "isfinite(y)",
        *(f"{name} IS NOT NULL" for name in required_cols),
    ]
    return f"(SELECT DISTINCT * FROM {table} WHERE {' AND '.join(conditions)})"


def cluster_assignments_sql(points: str, model: str) -> str:
    """Build a subquery that adds the ``cluster_id`` of, and ``sq_dist`` to, each point's nearest model row."""
    nearest_sql = f"(SELECT min({{'sq_dist': {SQ_DIST}, 'cluster_id': m.cluster_id}}) FROM {finite_rows_sql(model)} m)"
    matched_sql = f"(SELECT *, {nearest_sql} AS best FROM {points} p)"
    return f"(SELECT * EXCLUDE (best), unnest(best) FROM {matched_sql} WHERE best IS NOT NULL)"


def centroids_sql(labeled: str) -> str:
    """Build a subquery that computes ``n``, ``center_x``, ``center_y`` and ``sse`` for each cluster."""
    return f"""(
    SELECT cluster_id, count(*) AS n, avg(x) AS center_x, avg(y) AS center_y,
           count(*) * (var_pop(x) + var_pop(y)) AS sse
    FROM {labeled} GROUP BY cluster_id
)"""


def merged_centers_sql(centers: str, k: int, *, skip_zero: bool = False) -> str:
    """Build a subquery that merges the closest pair until ``k`` centers remain, with source ids in ``members``."""
    return f"""(
    WITH RECURSIVE levels AS (
        SELECT count(*) OVER () AS n, cluster_id, x, y, [cluster_id] AS members FROM {centers}
        UNION ALL
        SELECT n - 1, if(cluster_id = best.absorbed_id, best.kept_id, cluster_id),
               avg(x), avg(y), flatten(list(members))
        FROM levels JOIN (
            SELECT n, min({{'sq_dist': {SQ_DIST}, 'kept_id': p.cluster_id, 'absorbed_id': m.cluster_id}}) AS best
            FROM levels p JOIN levels m USING (n)
            WHERE n > {k} AND p.cluster_id < m.cluster_id AND ({SQ_DIST} > 0 OR NOT {skip_zero})
            GROUP BY n
        ) USING (n)
        GROUP BY 1, 2
    )
    SELECT cluster_id, x, y, members FROM levels QUALIFY n = min(n) OVER ()
)"""
