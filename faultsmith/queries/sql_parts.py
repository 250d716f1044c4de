"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from collections.abc import Sequence

from faultsmith.schema import FEATURES, READING_COLUMNS


def format_columns(template: str, columns: Sequence[str], separator: str = ", ") -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in columns)


def build_unpivot_sql(table: str, id_exprs: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots ``columns`` to ``id_exprs``, ``name`` and value ``x`` (null if not finite)."""
    names = format_columns("'{0}'", columns)
    values = format_columns("if(isfinite({0}), {0}, NULL)", columns)
    return f"(SELECT {id_exprs}, unnest([{names}]) AS name, unnest([{values}]) AS x FROM {table})"


def build_null_padded_sql(table: str) -> str:
    """Build a subquery that appends an all-null row with ``is_real`` set to false.

    This ensures that every unpivoted column forms a group, even when the input is empty.
    """
    return f"(SELECT *, true AS is_real FROM {table} UNION ALL BY NAME SELECT false AS is_real)"


FEATURE_LIST = format_columns("{0}", FEATURES)
READING_LIST = format_columns("{0}", READING_COLUMNS)
HAS_KEY = "engine_id IS NOT NULL AND cycle IS NOT NULL"
HAS_FINITE_FEATURES = format_columns("isfinite({0})", FEATURES, " AND ")
IS_COMPLETE = f"{HAS_KEY} AND {HAS_FINITE_FEATURES}"
NAN_AS_NULL = "engine_id, cycle, " + format_columns(
    "nullif({0}, 'nan'::DOUBLE) AS {0}", FEATURES
)
STDDEV_EXPR = "if(min(x) = max(x), 0, stddev_pop(x))"
SCALE_EXPR = "if(min(x) = max(x), 1, stddev_pop(x))"
RECORDED_DAY_EXPR = "make_timestamp(epoch_us(recorded_at))::DATE AS recorded_day"

COMPLETE_TELEMETRY_SUBQUERY = f"(SELECT * FROM telemetry WHERE {IS_COMPLETE})"
DISTINCT_MESSAGES_SUBQUERY = "(SELECT DISTINCT ON (message_id) * FROM telemetry_feed)"
LATEST_MESSAGES_SUBQUERY = f"""(
    SELECT DISTINCT ON (engine_id, cycle) * FROM telemetry_feed WHERE {HAS_KEY}
    ORDER BY received_at DESC, message_id DESC)"""

HISTORIES_CTE = f"""histories AS (
    SELECT row_number() OVER (PARTITION BY engine_id ORDER BY {READING_LIST}) - 1 AS row_index, *,
           count(*) OVER (PARTITION BY engine_id) AS n
    FROM {COMPLETE_TELEMETRY_SUBQUERY})"""

IS_INTEGER = (
    "(regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL)"
)
IS_DECIMAL = (
    "(regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    " AND coalesce(isfinite(TRY_CAST({0} AS DOUBLE)), false))"
)
IS_MISSING = "(coalesce({0}, '') IN ('', 'NaN', 'nan', 'NA', 'null'))"


def build_average_path_length_sql(size: str) -> str:
    estimate = f"2 * (ln({size} - 1) + 0.5772156649) - 2 * ({size} - 1) / {size}"
    return f"CASE WHEN {size} <= 1 THEN 0 WHEN {size} = 2 THEN 1 ELSE {estimate} END"


def build_forest_score_ctes(source: str) -> str:
    """Build recursive CTEs that score ``source`` with the stored isolation forest.

    The final CTE, ``scored``, contains each source row with its mean path length and anomaly score.
    """
    feature_names = format_columns("'{0}'", FEATURES)
    return f"""
    points AS MATERIALIZED (SELECT row_number() OVER () AS point, * FROM {source}),
    cells AS MATERIALIZED (
        SELECT point, list_position([{feature_names}], name) AS axis, x FROM {build_unpivot_sql("points", "point", FEATURES)}),
    nodes AS MATERIALIZED (SELECT *, list_position([{feature_names}], feature) AS axis FROM forest_nodes),
    walk AS (
        SELECT point, tree_id, node_no, axis, threshold, sample_rows, 0 AS steps
        FROM points, nodes WHERE node_no = 1 AND {HAS_FINITE_FEATURES}
        UNION ALL
        SELECT w.point, n.tree_id, n.node_no, n.axis, n.threshold, n.sample_rows, w.steps + 1
        FROM walk w JOIN cells c USING (point, axis)
        JOIN nodes n ON n.tree_id = w.tree_id AND n.node_no = 2 * w.node_no + (c.x > w.threshold)::INT),
    paths AS (
        SELECT point, avg(length) AS mean_path
        FROM (SELECT point, arg_max(steps + {build_average_path_length_sql("sample_rows")}, steps) AS length
              FROM walk GROUP BY point, tree_id)
        GROUP BY point),
    scored AS (
        SELECT *, pow(2, -mean_path / ({build_average_path_length_sql("256")})) - 0.5 AS anomaly_score
        FROM points LEFT JOIN paths USING (point))"""


def build_min_gap_ctes(order_by: str) -> str:
    """Build recursive CTEs that enforce a minimum gap between each engine's ``events``.

    The final CTE, ``kept``, contains events that start at least 10 steps after the previous accepted event ends.
    """
    return f"""
    visits AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY {order_by}) AS visit,
               count(*) OVER (PARTITION BY engine_id) AS visit_count
        FROM events),
    chain AS (
        SELECT engine_id, visit, end_index, 1::BIGINT AS kept_no FROM visits WHERE visit = 1
        UNION ALL
        SELECT c.engine_id, min(v.visit), arg_min(v.end_index, v.visit), c.kept_no + 1
        FROM chain c JOIN visits v ON v.engine_id = c.engine_id AND v.start_index >= c.end_index + 10
        GROUP BY c.engine_id, c.kept_no),
    kept AS (
        SELECT v.*, kept_no,
               lead(visit, 1, visit_count + 1) OVER (PARTITION BY engine_id ORDER BY visit) - visit - 1 AS rejected
        FROM visits v JOIN chain USING (engine_id, visit))"""
