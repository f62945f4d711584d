"""Reference SQL (DuckDB dialect) stating what several survey jobs return.

Each constant computes one job's result over the tables registered as views
under their own names; the tests compare the Spark jobs with them.  The
measurement parsing and label cleaning are spelled out as SQL expressions
below so every statement applies the same rules as the Spark code.
"""

# Text to double: trimmed decimal with optional sign and exponent, 'NaN', 'Infinity', else null.
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_PARSE = (
    "CASE WHEN regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(" + _TRIM + " AS DOUBLE) "
    "WHEN " + _TRIM + " = 'NaN' THEN CAST('NaN' AS DOUBLE) "
    "WHEN " + _TRIM + " = 'Infinity' THEN CAST('Infinity' AS DOUBLE) END"
)
_MEAS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

# Distance comparison key: distances equal after scaling by 1e9 and rounding are ties.
_TIE = "floor(({d}) * 1e9 + 0.5)"


def _parse(c: str) -> str:
    return _PARSE.format(c=c)


# Label key: NFC, white-space runs (no-break space included) to one space, trimmed, lower case.
_LABEL_KEY = "lower(trim(regexp_replace(nfc_normalize({c}), '[\\s\\x{{00A0}}\\x{{2000}}-\\x{{200A}}\\x{{3000}}]+', ' ', 'g')))"

_PARSED = (
    "parsed AS (SELECT reading_id, species, "
    + ", ".join(f"{_parse(m)} AS {m}" for m in _MEAS)
    + " FROM plant_readings)"
)
_POINTS = (
    "points AS (SELECT DISTINCT ON (reading_id) reading_id, ["
    + ", ".join(_MEAS)
    + "] AS features, species FROM parsed WHERE "
    + " AND ".join(f"coalesce(isfinite({m}), false)" for m in _MEAS)
    + ")"
)
_SEEDS = (
    "seeds AS (SELECT CAST(row_number() OVER (ORDER BY md5('1:' || CAST(reading_id AS VARCHAR)), reading_id) - 1 "
    "AS INTEGER) AS cluster, reading_id, features AS center FROM points "
    "QUALIFY row_number() OVER (ORDER BY md5('1:' || CAST(reading_id AS VARCHAR)), reading_id) <= 3)"
)
_SQ = " + ".join(f"(p.features[{i}] - s.center[{i}]) * (p.features[{i}] - s.center[{i}])" for i in range(1, 5))
_DIST = f"dist AS (SELECT p.reading_id, s.cluster, {_SQ} AS sq_dist FROM points p CROSS JOIN seeds s)"
_NEAREST = (
    "nearest AS (SELECT reading_id, cluster, sq_dist FROM dist "
    f"QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY {_TIE.format(d='sq_dist')}, cluster) = 1)"
)
_STATS = (
    "stats AS (SELECT n.cluster, count(*) AS n, ["
    + ", ".join(f"sum(p.features[{i}])" for i in range(1, 5))
    + "] AS vector_sum FROM nearest n JOIN points p USING (reading_id) GROUP BY n.cluster)"
)

PREVIEW_ROWS_SQL = (
    "SELECT reading_id, sepal_length, sepal_width, petal_length, petal_width, species "
    "FROM plant_readings ORDER BY reading_id LIMIT 5"
)

DROP_LABEL_SQL = "SELECT * EXCLUDE (species) FROM plant_readings"

CAST_FEATURES_SQL = f"WITH {_PARSED} SELECT reading_id, {', '.join(_MEAS)} FROM parsed"

ASSEMBLE_FEATURES_SQL = f"WITH {_PARSED}, {_POINTS} SELECT reading_id, features, species FROM points"

SAMPLE_CENTERS_SQL = f"WITH {_PARSED}, {_POINTS}, {_SEEDS} SELECT cluster, reading_id, center FROM seeds"

SQUARED_DISTANCE_SQL = f"WITH {_PARSED}, {_POINTS}, {_SEEDS}, {_DIST} SELECT reading_id, cluster, sq_dist FROM dist"

NEAREST_CENTER_SQL = (
    f"WITH {_PARSED}, {_POINTS}, {_SEEDS}, {_DIST}, {_NEAREST} SELECT reading_id, cluster, sq_dist FROM nearest"
)

CLUSTER_STATS_SQL = (
    f"WITH {_PARSED}, {_POINTS}, {_SEEDS}, {_DIST}, {_NEAREST}, {_STATS} SELECT cluster, n, vector_sum FROM stats"
)

CLUSTER_CENTROIDS_SQL = (
    f"WITH {_PARSED}, {_POINTS}, {_SEEDS}, {_DIST}, {_NEAREST}, {_STATS} "
    "SELECT cluster, [" + ", ".join(f"vector_sum[{i}] / n" for i in range(1, 5)) + "] AS center FROM stats"
)

CENTER_SHIFT_SQL = (
    f"WITH {_PARSED}, {_POINTS}, {_SEEDS}, {_DIST}, {_NEAREST}, {_STATS}, "
    "centroids AS (SELECT cluster, [" + ", ".join(f"vector_sum[{i}] / n" for i in range(1, 5)) + "] AS center "
    "FROM stats) SELECT coalesce(sum("
    + " + ".join(f"(s.center[{i}] - c.center[{i}]) * (s.center[{i}] - c.center[{i}])" for i in range(1, 5))
    + "), 0.0) AS shift FROM seeds s JOIN centroids c USING (cluster)"
)

DEDUPE_READINGS_SQL = "SELECT DISTINCT ON (reading_id) * FROM plant_readings"

DUPLICATE_VECTOR_GROUPS_SQL = (
    f"WITH {_PARSED}, {_POINTS} SELECT features, count(DISTINCT reading_id) AS n_readings, "
    "min(reading_id) AS min_reading_id FROM points GROUP BY features HAVING count(DISTINCT reading_id) >= 2"
)

_REASON = (
    "CASE WHEN "
    + " OR ".join(f"({m} IS NULL OR {_TRIM.format(c=m)} = '')" for m in _MEAS)
    + " THEN 'missing' WHEN "
    + " OR ".join(f"{_parse(m)} IS NULL" for m in _MEAS)
    + " THEN 'unparsable' WHEN "
    + " OR ".join(f"NOT isfinite({_parse(m)})" for m in _MEAS)
    + " THEN 'not_finite' END"
)

QUARANTINE_BAD_READINGS_SQL = (
    "WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY reading_id) AS copy FROM plant_readings), "
    f"judged AS (SELECT reading_id, CASE WHEN copy > 1 THEN 'duplicate' ELSE {_REASON} END AS reason FROM ranked) "
    "SELECT reading_id, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason FROM judged"
)

INVALID_REASON_COUNTS_SQL = (
    f"WITH q AS ({QUARANTINE_BAD_READINGS_SQL}) SELECT status, reason, count(*) AS n_rows FROM q "
    "GROUP BY status, reason"
)

FEATURE_PROFILE_SQL = (
    "WITH d AS (SELECT DISTINCT ON (reading_id) * FROM plant_readings), t AS (SELECT "
    + ", ".join(f"{_parse(m)} AS {m}" for m in _MEAS)
    + " FROM d) "
    + " UNION ALL ".join(
        f"SELECT '{m}' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE {m} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE {m} IS NOT NULL AND NOT isfinite({m})) AS n_not_finite, "
        f"min({m}) FILTER (WHERE isfinite({m})) AS min_value, max({m}) FILTER (WHERE isfinite({m})) AS max_value, "
        f"avg({m}) FILTER (WHERE isfinite({m})) AS mean_value FROM t"
        for m in _MEAS
    )
)

CLASS_BALANCE_SQL = (
    "WITH d AS (SELECT DISTINCT ON (reading_id) reading_id, species FROM plant_readings) "
    f"SELECT {_LABEL_KEY.format(c='species')} AS label, count(*) AS n_readings FROM d GROUP BY 1"
)

APPLY_LABEL_CORRECTIONS_SQL = (
    "WITH base AS (SELECT DISTINCT ON (reading_id) reading_id, species FROM plant_readings), "
    "latest AS (SELECT * FROM label_updates QUALIFY row_number() OVER "
    "(PARTITION BY reading_id ORDER BY updated_at DESC, update_id DESC) = 1) "
    "SELECT b.reading_id, CASE WHEN l.update_id IS NULL THEN b.species WHEN l.action = 'set' THEN l.species "
    "END AS species, l.update_id AS last_update_id FROM base b LEFT JOIN latest l USING (reading_id)"
)


def _sq(a: str, b: str) -> str:
    return " + ".join(f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(1, 5))


def _fit_steps(tol: float = 0.01, max_iter: int = 100) -> str:
    """The standard fit unrolled: step t reads snapshot t-1 and carries a done flag.

    Once an iteration's summed squared movement is at most ``tol`` (or
    ``max_iter`` is reached) later steps copy the snapshot unchanged, so
    snapshot ``max_iter`` holds the final centers, T and the last shift.
    """
    parts = [
        "c0 AS MATERIALIZED (SELECT cluster, center, false AS done, CAST(NULL AS DOUBLE) AS shift, 0 AS t_final "
        "FROM seeds)"
    ]
    for t in range(1, max_iter + 1):
        parts.append(
            f"n{t} AS MATERIALIZED (SELECT p.reading_id, c.cluster, {_sq('p.features', 'c.center')} AS sq_dist "
            f"FROM points p CROSS JOIN c{t - 1} c "
            f"QUALIFY row_number() OVER (PARTITION BY p.reading_id ORDER BY {_TIE.format(d=_sq('p.features', 'c.center'))}, "
            "c.cluster) = 1)"
        )
        parts.append(
            f"m{t} AS (SELECT n.cluster, count(*) AS n, ["
            + ", ".join(f"sum(p.features[{i}])" for i in range(1, 5))
            + f"] AS s FROM n{t} n JOIN points p USING (reading_id) GROUP BY n.cluster)"
        )
        parts.append(
            f"v{t} AS (SELECT o.cluster, o.center AS old, CASE WHEN m.n IS NULL THEN o.center ELSE ["
            + ", ".join(f"m.s[{i}] / m.n" for i in range(1, 5))
            + f"] END AS new, o.done, o.shift, o.t_final FROM c{t - 1} o LEFT JOIN m{t} m USING (cluster))"
        )
        parts.append(
            f"c{t} AS MATERIALIZED (SELECT cluster, CASE WHEN done THEN old ELSE new END AS center, "
            f"done OR sum({_sq('old', 'new')}) OVER () <= {tol!r} OR {t} >= {max_iter} AS done, "
            f"CASE WHEN done THEN shift ELSE sum({_sq('old', 'new')}) OVER () END AS shift, "
            f"CASE WHEN done THEN t_final ELSE {t} END AS t_final FROM v{t})"
        )
    t = max_iter + 1
    parts.append(
        f"n{t} AS MATERIALIZED (SELECT p.reading_id, c.cluster, {_sq('p.features', 'c.center')} AS sq_dist "
        f"FROM points p CROSS JOIN c{t - 1} c "
        f"QUALIFY row_number() OVER (PARTITION BY p.reading_id ORDER BY {_TIE.format(d=_sq('p.features', 'c.center'))}, "
        "c.cluster) = 1)"
    )
    return ", ".join(parts)


_FIT_PREFIX = f"WITH {_PARSED}, {_POINTS}, {_SEEDS}, {_fit_steps()}"
_LAST = "c100"

FIT_SUMMARY_SQL = (
    f"{_FIT_PREFIX} SELECT cluster, center, CAST(t_final AS INTEGER) AS n_iter, shift AS final_shift, "
    f"shift <= 0.01 AS converged FROM {_LAST}"
)

CENTER_HISTORY_SQL = (
    f"{_FIT_PREFIX}, h AS ("
    + " UNION ALL ".join(f"SELECT {t} AS iteration, cluster, center FROM c{t}" for t in range(0, 101))
    + f") SELECT CAST(iteration AS INTEGER) AS iteration, cluster, center FROM h "
    f"WHERE iteration <= (SELECT max(t_final) FROM {_LAST})"
)

KMEANS_FIT_SQL = (
    f"{_FIT_PREFIX}, fin AS (SELECT p.reading_id, c.cluster, {_sq('p.features', 'c.center')} AS sq_dist "
    f"FROM points p CROSS JOIN {_LAST} c "
    f"QUALIFY row_number() OVER (PARTITION BY p.reading_id ORDER BY {_TIE.format(d=_sq('p.features', 'c.center'))}, "
    "c.cluster) = 1) "
    f"SELECT c.cluster, c.center, count(f.reading_id) AS n_points, coalesce(sum(f.sq_dist), 0.0) AS cost "
    f"FROM {_LAST} c LEFT JOIN fin f USING (cluster) GROUP BY c.cluster, c.center"
)


# Every point under every snapshot t = 0..T: the nearest-center table of step t+1.
_REPLAY = (
    "replay AS ("
    + " UNION ALL ".join(
        f"SELECT {t} AS iteration, reading_id, cluster, sq_dist FROM n{t + 1} "
        f"WHERE {t} <= (SELECT max(t_final) FROM {_LAST})"
        for t in range(0, 101)
    )
    + ")"
)
_FINAL = f"fin AS (SELECT reading_id, cluster, sq_dist FROM n101)"
_FIELD3 = "field3 AS (SELECT DISTINCT position, class_name FROM species_classes WHERE scheme = 'field3')"
_FIELD4 = "field4 AS (SELECT DISTINCT position, class_name FROM species_classes WHERE scheme = 'field4')"
_CHECKED = (
    "checked AS (SELECT r.iteration, r.reading_id, r.cluster, r.sq_dist, f.class_name AS predicted_label, "
    f"coalesce({_LABEL_KEY.format(c='p.species')} = lower(f.class_name), false) AS correct, p.features, "
    f"{_LABEL_KEY.format(c='p.species')} AS species_key "
    "FROM replay r JOIN points p USING (reading_id) LEFT JOIN field3 f ON f.position = r.cluster)"
)
_REPLAY_PREFIX = f"{_FIT_PREFIX}, {_REPLAY}"

REPLAY_ASSIGNMENTS_SQL = (
    f"{_REPLAY_PREFIX} SELECT CAST(iteration AS INTEGER) AS iteration, reading_id, cluster, sq_dist FROM replay"
)

SNAPSHOT_SINK_SQL = REPLAY_ASSIGNMENTS_SQL

COST_BY_ITERATION_SQL = (
    f"{_REPLAY_PREFIX} SELECT CAST(iteration AS INTEGER) AS iteration, sum(sq_dist) AS cost, count(*) AS n_points, "
    "CAST(count(DISTINCT cluster) AS INTEGER) AS n_nonempty FROM replay GROUP BY iteration"
)

CLUSTER_SIZES_BY_ITERATION_SQL = (
    f"{_REPLAY_PREFIX} SELECT CAST(iteration AS INTEGER) AS iteration, cluster, count(*) AS n_points "
    "FROM replay GROUP BY iteration, cluster"
)

NAME_CLUSTERS_SQL = (
    f"{_REPLAY_PREFIX}, {_FIELD3}, {_CHECKED} SELECT CAST(iteration AS INTEGER) AS iteration, reading_id, cluster, "
    "predicted_label FROM checked"
)

CHECK_LABELS_SQL = (
    f"{_REPLAY_PREFIX}, {_FIELD3}, {_CHECKED} SELECT CAST(iteration AS INTEGER) AS iteration, reading_id, "
    "predicted_label, correct FROM checked"
)

LABEL_MATCHES_BY_ITERATION_SQL = (
    f"{_REPLAY_PREFIX}, {_FIELD3}, {_CHECKED} SELECT CAST(iteration AS INTEGER) AS iteration, count(*) AS n_points, "
    "count(*) FILTER (WHERE species_key IN (SELECT lower(class_name) FROM field3)) AS n_labelled, "
    "count(*) FILTER (WHERE correct) AS n_correct, count(*) FILTER (WHERE correct) / count(*) AS share_correct "
    "FROM checked GROUP BY iteration"
)

_PANELS = (
    "panels AS (SELECT * FROM (VALUES (0, 'sepal_length', 'sepal_width', 1, 2), "
    "(1, 'sepal_length', 'petal_length', 1, 3), (2, 'sepal_length', 'petal_width', 1, 4), "
    "(3, 'sepal_width', 'petal_length', 2, 3), (4, 'petal_length', 'petal_width', 3, 4)) "
    "AS t(panel, x_name, y_name, xi, yi))"
)
_PAIRS = (
    "pairs AS (SELECT r.iteration, q.panel, q.x_name, q.y_name, r.reading_id, p.features[q.xi] AS x, "
    "p.features[q.yi] AS y, r.cluster FROM replay r JOIN points p USING (reading_id) CROSS JOIN panels q)"
)

PAIR_POINTS_SQL = (
    f"{_REPLAY_PREFIX}, {_PANELS}, {_PAIRS} SELECT CAST(iteration AS INTEGER) AS iteration, "
    "CAST(panel AS INTEGER) AS panel, x_name, y_name, reading_id, x, y, cluster FROM pairs"
)

CHECK_POINTS_SQL = (
    f"{_REPLAY_PREFIX}, {_FIELD3}, {_CHECKED} SELECT CAST(iteration AS INTEGER) AS iteration, reading_id, "
    "features[1] AS x, features[2] AS y, correct FROM checked"
)

BINNED_PAIR_PLOT_SQL = (
    f"{_REPLAY_PREFIX}, {_PANELS}, {_PAIRS} SELECT CAST(iteration AS INTEGER) AS iteration, "
    "CAST(panel AS INTEGER) AS panel, CAST(floor(x / 0.25) AS BIGINT) AS bin_x, CAST(floor(y / 0.25) AS BIGINT) "
    "AS bin_y, cluster, count(*) AS n FROM pairs GROUP BY ALL"
)

REPLAY_READINGS_SNAPSHOTS_SQL = (
    f"{_REPLAY_PREFIX}, {_FIELD3}, {_CHECKED} SELECT CAST(iteration AS INTEGER) AS iteration, cluster, "
    "count(*) AS n_points, count(*) FILTER (WHERE correct) AS n_correct, sum(sq_dist) AS sum_sq_dist "
    "FROM checked GROUP BY iteration, cluster"
)

TRAIN_READINGS_KMEANS_SQL = (
    f"{_FIT_PREFIX}, {_FINAL} SELECT c.cluster, c.center, count(f.reading_id) AS n_points, "
    "CAST(c.t_final AS INTEGER) AS n_iter, c.shift AS final_shift, c.shift <= 0.01 AS converged "
    f"FROM {_LAST} c LEFT JOIN fin f USING (cluster) GROUP BY ALL"
)

CLUSTER_TIGHTNESS_SQL = (
    f"{_FIT_PREFIX}, {_FINAL} SELECT cluster, count(*) AS n_points, sum(sq_dist) AS sum_sq_dist, "
    "avg(sq_dist) AS mean_sq_dist, max(sq_dist) AS max_sq_dist FROM fin GROUP BY cluster"
)

CLUSTER_FEATURE_RANGES_SQL = (
    f"{_FIT_PREFIX}, {_FINAL}, fp AS (SELECT f.cluster, p.features FROM fin f JOIN points p USING (reading_id)) "
    + " UNION ALL ".join(
        f"SELECT cluster, '{m}' AS feature, min(features[{i + 1}]) AS min_value, max(features[{i + 1}]) AS max_value, "
        f"avg(features[{i + 1}]) AS mean_value FROM fp GROUP BY cluster"
        for i, m in enumerate(_MEAS)
    )
)

FARTHEST_POINTS_PER_CLUSTER_SQL = (
    f"{_FIT_PREFIX}, {_FINAL} SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY sq_dist DESC, "
    "reading_id) AS INTEGER) AS rank, reading_id, sq_dist FROM fin "
    "QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY sq_dist DESC, reading_id) <= 10"
)

CENTER_SEPARATION_SQL = (
    f"{_FIT_PREFIX} SELECT a.cluster AS cluster_a, b.cluster AS cluster_b, {_sq('a.center', 'b.center')} AS sq_dist "
    f"FROM {_LAST} a JOIN {_LAST} b ON a.cluster < b.cluster"
)

_CLASSED = (
    "classed AS (SELECT f.cluster, f.reading_id, c.class_name, c.position FROM fin f JOIN points p USING (reading_id) "
    f"LEFT JOIN field4 c ON lower(c.class_name) = {_LABEL_KEY.format(c='p.species')})"
)
_CONF = "conf AS (SELECT cluster, class_name, min(position) AS position, count(*) AS n FROM classed GROUP BY ALL)"
_EVAL_PREFIX = f"{_FIT_PREFIX}, {_FINAL}, {_FIELD4}, {_CLASSED}, {_CONF}"

CONFUSION_TABLE_SQL = f"{_EVAL_PREFIX} SELECT cluster, class_name, n FROM conf"

MAJORITY_LABEL_NAMING_SQL = (
    f"{_EVAL_PREFIX}, tot AS (SELECT cluster, sum(n) AS n_points FROM conf GROUP BY cluster), "
    "best AS (SELECT cluster, class_name, n FROM conf WHERE class_name IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY n DESC, position) = 1) "
    "SELECT t.cluster, b.class_name, t.n_points, coalesce(b.n, 0) AS n_majority FROM tot t LEFT JOIN best b USING (cluster)"
)

ADJUSTED_RAND_INDEX_SQL = (
    f"{_EVAL_PREFIX}, u AS (SELECT * FROM conf WHERE class_name IS NOT NULL), "
    "s AS (SELECT sum(n * (n - 1) / 2.0) AS sij, sum(n) AS npts FROM u), "
    "a AS (SELECT sum(x * (x - 1) / 2.0) AS sa FROM (SELECT sum(n) AS x FROM u GROUP BY cluster)), "
    "b AS (SELECT sum(x * (x - 1) / 2.0) AS sb FROM (SELECT sum(n) AS x FROM u GROUP BY class_name)) "
    "SELECT coalesce(npts, 0) AS n_points, CASE WHEN (sa + sb) / 2.0 <> sa * sb / (npts * (npts - 1) / 2.0) "
    "THEN (sij - sa * sb / (npts * (npts - 1) / 2.0)) / ((sa + sb) / 2.0 - sa * sb / (npts * (npts - 1) / 2.0)) "
    "END AS ari FROM s, a, b"
)

SITE_CLUSTER_MIX_SQL = (
    f"WITH {_PARSED}, pts_sites AS (SELECT DISTINCT ON (reading_id) reading_id, site_id FROM plant_readings), "
    f"{_POINTS}, {_SEEDS}, {_fit_steps()}, {_FINAL}, "
    "sites AS (SELECT DISTINCT ON (site_id) site_id, region FROM site_registry), "
    "m AS (SELECT s.region, f.cluster, count(*) AS n_points FROM fin f JOIN pts_sites ps USING (reading_id) "
    "LEFT JOIN sites s ON s.site_id = ps.site_id GROUP BY ALL) "
    "SELECT region, cluster, n_points, n_points / sum(n_points) OVER (PARTITION BY region) AS share FROM m"
)

STANDARDIZE_FEATURES_SQL = (
    f"WITH {_PARSED}, {_POINTS}, st AS (SELECT "
    + ", ".join(f"avg(features[{i}]) AS m{i}, stddev_pop(features[{i}]) AS s{i}" for i in range(1, 5))
    + " FROM points) SELECT reading_id, ["
    + ", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE (features[{i}] - m{i}) / s{i} END" for i in range(1, 5))
    + "] AS z FROM points, st"
)


# --------------------------------------------------------------- generic fits


def _dist(a: str, b: str, dim: int) -> str:
    """Squared distance of two lists, summed in position order."""
    if dim <= 8:
        return " + ".join(f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(1, dim + 1))
    return (
        f"list_reduce(list_transform(range(1, {dim + 1}), lambda i: ({a}[i] - {b}[i]) * ({a}[i] - {b}[i])), "
        "lambda x, y: x + y)"
    )


def _lloyd(p: str, points: str, seeds: str, dim: int, tol: float = 0.01, max_iter: int = 100,
           group: str | None = None) -> str:
    """Lloyd's k-means unrolled into CTEs named ``<p>c<t>`` (snapshots) and ``<p>n<t>`` (assignments).

    ``points`` exposes ``[group,] id, features``; ``seeds`` exposes
    ``[group,] cluster, center``.  Each group stops on its own; snapshot
    ``max_iter`` holds the final centers, ``t_final`` and the last ``shift``.
    """
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    on = f"JOIN {{c}} c USING ({group})" if group else "CROSS JOIN {c} c"
    parts = [
        f"{p}long AS MATERIALIZED (SELECT {g}id, generate_subscripts(features, 1) AS j, unnest(features) AS v "
        f"FROM {points})",
        f"{p}c0 AS MATERIALIZED (SELECT {g}cluster, center, false AS done, CAST(NULL AS DOUBLE) AS shift, "
        f"0 AS t_final FROM {seeds})",
    ]
    for t in range(1, max_iter + 2):
        d = _dist("p.features", "c.center", dim)
        parts.append(
            f"{p}n{t} AS MATERIALIZED (SELECT {'p.' + group + ', ' if group else ''}p.id, c.cluster, {d} AS sq_dist "
            f"FROM {points} p {on.format(c=f'{p}c{t - 1}')} "
            f"QUALIFY row_number() OVER (PARTITION BY {'p.' + group + ', ' if group else ''}p.id "
            f"ORDER BY {_TIE.format(d=d)}, c.cluster) = 1)"
        )
        if t > max_iter:
            break
        parts.append(
            f"{p}m{t} AS (SELECT {g}cluster, max(cnt) AS n, list(s ORDER BY j) AS s FROM ("
            f"SELECT {'n.' + group + ', ' if group else ''}n.cluster, l.j, sum(l.v) AS s, count(*) AS cnt "
            f"FROM {p}n{t} n JOIN {p}long l USING ({g}id) GROUP BY ALL) GROUP BY ALL)"
        )
        mean = f"list_transform(range(1, {dim + 1}), lambda i: m.s[i] / m.n)"
        parts.append(
            f"{p}v{t} AS (SELECT {'o.' + group + ', ' if group else ''}o.cluster, o.center AS old, "
            f"CASE WHEN m.n IS NULL THEN o.center ELSE {mean} END AS new, o.done, o.shift, o.t_final "
            f"FROM {p}c{t - 1} o LEFT JOIN {p}m{t} m USING ({g}cluster))"
        )
        mv = f"sum({_dist('old', 'new', dim)}) OVER ({part})"
        parts.append(
            f"{p}c{t} AS MATERIALIZED (SELECT {g}cluster, CASE WHEN done THEN old ELSE new END AS center, "
            f"done OR {mv} <= {tol!r} OR {t} >= {max_iter} AS done, "
            f"CASE WHEN done THEN shift ELSE {mv} END AS shift, "
            f"CASE WHEN done THEN t_final ELSE {t} END AS t_final FROM {p}v{t})"
        )
    return ", ".join(parts)


def _md5_seeds(name: str, points: str, k: int = 3, group: str | None = None) -> str:
    g = f"PARTITION BY {group} " if group else ""
    gc = f"{group}, " if group else ""
    order = f"ORDER BY md5('1:' || CAST(id AS VARCHAR)), id"
    return (
        f"{name} AS (SELECT {gc}CAST(row_number() OVER ({g}{order}) - 1 AS INTEGER) AS cluster, features AS center "
        f"FROM {points} QUALIFY row_number() OVER ({g}{order}) <= {k}"
        + (f" AND count(*) OVER (PARTITION BY {group}) >= {k}" if group else "")
        + ")"
    )


EMBEDDINGS_CLUSTER_ENTRY_SQL = (
    "WITH ep AS (SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS features, 'class_' || CAST(label AS VARCHAR) "
    "AS label FROM embeddings), "
    + _md5_seeds("es", "ep")
    + ", "
    + _lloyd("e_", "ep", "es", 64)
    + " SELECT n.cluster, count(*) AS n_rows, sum(n.sq_dist) AS sum_sq_dist, "
    "count(*) FILTER (WHERE p.label = 'class_' || CAST(n.cluster AS VARCHAR)) AS n_label_match "
    "FROM e_n101 n JOIN ep p USING (id) GROUP BY n.cluster"
)

EMBEDDING_KMEANS_SQL = (
    "WITH lp AS (SELECT scan_id AS id, CAST(embedding AS DOUBLE[]) AS features FROM leaf_embeddings "
    "WHERE model_tag = 'leafnet-v1' AND embedding IS NOT NULL AND len(embedding) = 32 "
    "AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))), "
    + _md5_seeds("ls", "lp")
    + ", "
    + _lloyd("l_", "lp", "ls", 32)
    + " SELECT c.cluster, count(n.id) AS n_points, coalesce(sum(n.sq_dist), 0.0) AS sum_sq_dist, "
    "CAST(c.t_final AS INTEGER) AS n_iter FROM l_c100 c LEFT JOIN l_n101 n USING (cluster) GROUP BY c.cluster, c.t_final"
)

LINEITEM_KMEANS_BENCH_SQL = (
    "WITH li AS (SELECT l_orderkey, l_linenumber, l_returnflag, "
    "[l_quantity, l_extendedprice, l_discount, l_tax] AS features FROM lineitem "
    "WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_tax)), "
    "lp AS (SELECT row_number() OVER () AS id, * FROM li), "
    "firsts AS (SELECT features, min(rn) AS first FROM (SELECT features, row_number() OVER (ORDER BY l_orderkey, "
    "l_linenumber, features[1], features[2], features[3], features[4]) AS rn FROM li) GROUP BY features), "
    "lsd AS (SELECT CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS cluster, features AS center "
    "FROM firsts QUALIFY row_number() OVER (ORDER BY first) <= 3), "
    + _lloyd("b_", "lp", "lsd", 4)
    + " SELECT c.cluster, c.center, count(n.id) AS n_rows, "
    "count(n.id) FILTER (WHERE p.l_returnflag = (['A', 'N', 'R'])[c.cluster + 1]) AS n_match, "
    "CAST(c.t_final AS INTEGER) AS n_iter FROM b_c100 c LEFT JOIN b_n101 n USING (cluster) "
    "LEFT JOIN lp p ON p.id = n.id GROUP BY c.cluster, c.center, c.t_final"
)

_SITE_POINTS = (
    f"{_PARSED}, sp AS (SELECT DISTINCT ON (reading_id) reading_id AS id, site_id, "
    "[" + ", ".join(_MEAS) + "] AS features FROM parsed p JOIN (SELECT DISTINCT ON (reading_id) reading_id, site_id "
    "FROM plant_readings) USING (reading_id) WHERE "
    + " AND ".join(f"coalesce(isfinite({m}), false)" for m in _MEAS)
    + ")"
)

KMEANS_PER_SITE_SQL = (
    f"WITH {_SITE_POINTS}, gp AS (SELECT * FROM sp WHERE site_id IS NOT NULL), "
    + _md5_seeds("gs", "gp", group="site_id")
    + ", "
    + _lloyd("s_", "gp", "gs", 4, group="site_id")
    + " SELECT c.site_id, c.cluster, c.center, count(n.id) AS n_points, CAST(c.t_final AS INTEGER) AS n_iter "
    "FROM s_c100 c LEFT JOIN s_n101 n USING (site_id, cluster) GROUP BY c.site_id, c.cluster, c.center, c.t_final"
)

KMEANS_PER_REGION_SQL = (
    f"WITH {_SITE_POINTS}, sites AS (SELECT DISTINCT ON (site_id) site_id, region FROM site_registry), "
    "gp AS (SELECT sp.id, s.region, sp.features FROM sp JOIN sites s USING (site_id) WHERE s.region IS NOT NULL), "
    + _md5_seeds("gs", "gp", group="region")
    + ", "
    + _lloyd("r_", "gp", "gs", 4, group="region")
    + " SELECT c.region, c.cluster, c.center, count(n.id) AS n_points, CAST(c.t_final AS INTEGER) AS n_iter "
    "FROM r_c100 c LEFT JOIN r_n101 n USING (region, cluster) GROUP BY c.region, c.cluster, c.center, c.t_final"
)


# ------------------------------------------------------------------- the feed

_EARLIEST = (
    "earliest AS (SELECT * FROM reading_stream QUALIFY row_number() OVER (PARTITION BY event_id "
    "ORDER BY arrival_time) = 1)"
)
_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_UNIT = "json_extract_string(payload, '$.unit')"
_SCALE = f"CASE WHEN {_UNIT} IS NULL THEN 1.0 WHEN {_UNIT} = 'mm' THEN 0.1 END"
_VALS = [f"TRY_CAST(json_extract(payload, '$.{m}') AS DOUBLE) * ({_SCALE})" for m in _MEAS]
_OK = (
    "coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT' AND ("
    + f"{_SCALE}) IS NOT NULL AND "
    + " AND ".join(f"json_type(payload, '$.{m}') IN {_NUMERIC}" for m in _MEAS)
    + " AND "
    + " AND ".join(f"isfinite({v})" for v in _VALS)
    + ", false)"
)
_PARSED_FEED = (
    f"{_EARLIEST}, feed AS (SELECT event_id, reading_id, site_id, event_time, arrival_time, species, "
    f"CASE WHEN json_valid(payload) THEN {_OK} ELSE false END AS valid, payload FROM earliest), "
    "typed AS (SELECT *, CASE WHEN valid THEN [" + ", ".join(_VALS) + "] END AS features FROM feed)"
)
_GIVEN = (
    "given AS (SELECT DISTINCT cluster, center FROM start_centers WHERE run_name = 'given_k4'), "
    f"assigned AS (SELECT t.event_id, t.event_time, t.arrival_time, t.species, g.cluster, "
    f"{_sq('t.features', 'g.center')} AS sq_dist FROM typed t CROSS JOIN given g WHERE t.valid "
    f"QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY {_TIE.format(d=_sq('t.features', 'g.center'))}, "
    "g.cluster) = 1)"
)

STREAM_DEDUPE_EVENTS_SQL = (
    f"WITH {_EARLIEST} SELECT event_id, reading_id, site_id, event_time, arrival_time, payload, species FROM earliest"
)

STREAM_PARSE_READINGS_SQL = (
    f"WITH {_PARSED_FEED} SELECT event_id, reading_id, site_id, event_time, features, valid, species FROM typed"
)

STREAM_ASSIGN_READINGS_SQL = (
    f"WITH {_PARSED_FEED}, {_GIVEN} SELECT event_id, event_time, cluster, sq_dist FROM assigned"
)

STREAM_WINDOW_CLUSTER_COUNTS_SQL = (
    f"WITH {_PARSED_FEED}, {_GIVEN}, w AS (SELECT time_bucket(INTERVAL '1 hour', event_time) AS window_start, "
    "cluster, arrival_time FROM assigned) SELECT window_start, cluster, count(*) AS n_events FROM w "
    "WHERE arrival_time <= window_start + INTERVAL '3 hours' GROUP BY window_start, cluster"
)

STREAM_LABEL_MATCHES_SQL = (
    f"WITH {_PARSED_FEED}, {_GIVEN}, {_FIELD4}, lab AS (SELECT a.*, c.class_name, "
    "(SELECT class_name FROM field4 WHERE position = a.cluster) AS named FROM assigned a "
    f"LEFT JOIN field4 c ON lower(c.class_name) = {_LABEL_KEY.format(c='a.species')}) "
    "SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS arrival_date, count(*) AS n_events, count(class_name) AS n_labelled, "
    "count(*) FILTER (WHERE class_name = named) AS n_correct FROM lab GROUP BY ALL"
)

STREAM_LABEL_CORRECTIONS_SQL = APPLY_LABEL_CORRECTIONS_SQL

SCORE_NEW_READINGS_SQL = (
    f"{_FIT_PREFIX}, {_PARSED_FEED} SELECT t.event_id, c.cluster, {_sq('t.features', 'c.center')} AS sq_dist "
    f"FROM typed t CROSS JOIN {_LAST} c WHERE t.valid "
    f"QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY {_TIE.format(d=_sq('t.features', 'c.center'))}, "
    "c.cluster) = 1"
)

# ---------------------------------------------------------------- predictors

_SPLIT_AT = "TIMESTAMPTZ '2025-09-01 00:00:00+00'"
_LABELLED = (
    f"{_PARSED}, {_POINTS}, {_FIELD4}, obs AS (SELECT DISTINCT ON (reading_id) reading_id, observed_at "
    "FROM plant_readings), lp AS (SELECT p.reading_id AS id, p.features, c.class_name AS actual, c.position, "
    f"CASE WHEN o.observed_at < {_SPLIT_AT} THEN 'train' WHEN o.observed_at >= {_SPLIT_AT} THEN 'test' END AS part "
    "FROM points p JOIN obs o USING (reading_id) "
    f"LEFT JOIN field4 c ON lower(c.class_name) = {_LABEL_KEY.format(c='p.species')})"
)

NEAREST_CENTROID_SPECIES_SQL = (
    f"WITH {_LABELLED}, means AS (SELECT actual, min(position) AS position, ["
    + ", ".join(f"avg(features[{i}])" for i in range(1, 5))
    + "] AS center FROM lp WHERE part = 'train' AND actual IS NOT NULL GROUP BY actual) "
    f"SELECT t.id AS reading_id, m.actual AS predicted, t.actual FROM lp t CROSS JOIN means m WHERE t.part = 'test' "
    f"QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY {_TIE.format(d=_sq('t.features', 'm.center'))}, "
    "m.position) = 1"
)

CLUSTER_SPECIES_PREDICTOR_SQL = (
    f"WITH {_LABELLED}, tr AS (SELECT * FROM lp WHERE part = 'train'), "
    + _md5_seeds("ts", "tr", k=4)
    + ", "
    + _lloyd("k_", "tr", "ts", 4)
    + ", conf AS (SELECT n.cluster, t.actual, min(t.position) AS position, count(*) AS n FROM k_n101 n "
    "JOIN tr t USING (id) WHERE t.actual IS NOT NULL GROUP BY ALL), "
    "names AS (SELECT cluster, actual AS name FROM conf QUALIFY row_number() OVER (PARTITION BY cluster "
    "ORDER BY n DESC, position) = 1), "
    "te AS (SELECT * FROM lp WHERE part = 'test'), "
    f"tn AS (SELECT t.id, t.actual, c.cluster FROM te t CROSS JOIN k_c100 c "
    f"QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY {_TIE.format(d=_sq('t.features', 'c.center'))}, "
    "c.cluster) = 1) "
    "SELECT tn.id AS reading_id, tn.cluster, nm.name AS predicted, tn.actual FROM tn LEFT JOIN names nm USING (cluster)"
)


ELBOW_COSTS_SQL = (
    f"WITH {_PARSED}, {_POINTS}, "
    "kp AS (SELECT r.k, p.reading_id AS id, p.features FROM points p CROSS JOIN range(1, 11) r(k)), "
    "drawn AS (SELECT CAST(row_number() OVER (ORDER BY md5('1:' || CAST(reading_id AS VARCHAR)), reading_id) - 1 "
    "AS INTEGER) AS cluster, features AS center FROM points "
    "QUALIFY row_number() OVER (ORDER BY md5('1:' || CAST(reading_id AS VARCHAR)), reading_id) <= 10), "
    "ks AS (SELECT r.k, d.cluster, d.center FROM drawn d JOIN range(1, 11) r(k) ON d.cluster < r.k), "
    + _lloyd("k_", "kp", "ks", 4, group="k")
    + " SELECT CAST(c.k AS INTEGER) AS k, CAST(max(c.t_final) AS INTEGER) AS n_iter, "
    "(SELECT sum(sq_dist) FROM k_n101 n WHERE n.k = c.k) AS cost, "
    "(SELECT CAST(count(DISTINCT cluster) AS INTEGER) FROM k_n101 n WHERE n.k = c.k) AS n_nonempty "
    "FROM k_c100 c GROUP BY c.k"
)

STANDARDIZED_KMEANS_FIT_SQL = (
    f"WITH {_PARSED}, {_POINTS}, st AS (SELECT "
    + ", ".join(f"avg(features[{i}]) AS m{i}, stddev_pop(features[{i}]) AS s{i}" for i in range(1, 5))
    + " FROM points), zp AS (SELECT reading_id AS id, features AS cm, ["
    + ", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE (features[{i}] - m{i}) / s{i} END" for i in range(1, 5))
    + "] AS features FROM points, st), "
    + _md5_seeds("zs", "zp")
    + ", "
    + _lloyd("z_", "zp", "zs", 4)
    + " SELECT c.cluster, c.center AS center_z, count(n.id) AS n_points, CASE WHEN count(n.id) > 0 THEN ["
    + ", ".join(f"avg(p.cm[{i}])" for i in range(1, 5))
    + "] END AS center_cm, CAST(c.t_final AS INTEGER) AS n_iter FROM z_c100 c LEFT JOIN z_n101 n USING (cluster) "
    "LEFT JOIN zp p ON p.id = n.id GROUP BY c.cluster, c.center, c.t_final"
)

EMBEDDING_SPECIES_PREDICTOR_SQL = (
    f"WITH {_FIELD4}, le AS (SELECT scan_id, CAST(embedding AS DOUBLE[]) AS features, species, captured_at "
    "FROM leaf_embeddings WHERE model_tag = 'leafnet-v1' AND embedding IS NOT NULL AND len(embedding) = 32 "
    "AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))), "
    "lab AS (SELECT l.scan_id, l.features, c.class_name AS actual, c.position, "
    f"CASE WHEN l.captured_at < {_SPLIT_AT} THEN 'train' ELSE 'test' END AS part FROM le l "
    f"LEFT JOIN field4 c ON lower(c.class_name) = {_LABEL_KEY.format(c='l.species')}), "
    "long AS (SELECT actual, position, generate_subscripts(features, 1) AS j, unnest(features) AS v FROM lab "
    "WHERE part = 'train' AND actual IS NOT NULL), "
    "means AS (SELECT actual, min(position) AS position, list(m ORDER BY j) AS center FROM "
    "(SELECT actual, position, j, avg(v) AS m FROM long GROUP BY ALL) GROUP BY actual) "
    "SELECT t.scan_id, m.actual AS predicted, t.actual FROM lab t CROSS JOIN means m WHERE t.part = 'test' "
    f"QUALIFY row_number() OVER (PARTITION BY t.scan_id ORDER BY {_TIE.format(d=_dist('t.features', 'm.center', 32))}, "
    "m.position) = 1"
)
