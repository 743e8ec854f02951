"""Reference SQL (DuckDB) shared by the jobs' own reference statements: landing health,
typed readings and the registry lookup, over the stored tables as views.

DuckDB's JSON reader rejects NaN and Infinity tokens, which are valid readings here, so
they are replaced by a marker string before the validity test and typed as nan from it.
"""

LANDING_HEALTH_SQL = r"""
SELECT f.*, coalesce(r.n, 0) AS n_rows,
       CASE WHEN f.status <> 200 THEN 'http_status'
            WHEN coalesce(f.n_bytes, 0) <= 0 THEN 'empty'
            WHEN f.header IS NULL THEN 'not_envelope'
            WHEN NOT coalesce(r.ok, true) THEN 'truncated' END AS reason
FROM landed_files f LEFT JOIN (
    SELECT file_id, count(*) AS n,
           bool_and(json_valid(regexp_replace(row_json, '(-?Infinity|NaN)', '"__nonfinite__"', 'g'))) AS ok
    FROM reading_rows GROUP BY file_id
) r USING (file_id)
"""

# Typed readings of good landings, written directly on the JSON text.
TYPED_READINGS_SQL = r"""
WITH good AS (SELECT * FROM (""" + LANDING_HEALTH_SQL + r""") WHERE reason IS NULL),
r AS (
    SELECT g.file_id, rr.row_pos, g.as_of, g.folder, g.fetched_at, rr.row_json AS raw,
           nullif(regexp_extract(g.file_name, '^([^-]+)-(.+)-([0-9]+)\.json$', 2), '') AS wsi,
           nullif(regexp_extract(g.file_name, '^([^-]+)-(.+)-([0-9]+)\.json$', 3), '') AS period,
           TRY_CAST(regexp_replace(rr.row_json, '(-?Infinity|NaN)', '"__nonfinite__"', 'g') AS JSON) AS j
    FROM reading_rows rr JOIN good g USING (file_id)
), t AS (
    SELECT *, json_type(j) = 'ARRAY' AND json_array_length(j) >= 6 AS ok,
           json_type(j, '$[#-3]') AS vt, json_type(j, '$[#-1]') AS qt FROM r
)
SELECT file_id, row_pos, wsi, period, as_of, folder, fetched_at, raw, j, ok,
       CASE WHEN ok THEN j->>'$[1]' END AS element,
       CASE WHEN ok AND json_type(j, '$[#-4]') = 'VARCHAR'
                 AND regexp_full_match(j->>'$[#-4]', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN timezone('UTC', try_strptime(j->>'$[#-4]', '%Y-%m-%dT%H:%M:%SZ')) END AS ts,
       CASE WHEN NOT ok THEN 'bad_row' WHEN vt = 'DOUBLE' THEN 'float' WHEN vt IN ('BIGINT', 'UBIGINT') THEN 'int'
            WHEN vt = 'VARCHAR' AND j->>'$[#-3]' = '__nonfinite__' THEN 'nan'
            WHEN vt = 'VARCHAR' THEN 'string' WHEN vt = 'NULL' THEN 'null' ELSE 'other' END AS value_kind,
       CASE WHEN ok AND vt IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$[#-3]' AS DOUBLE) END AS value,
       coalesce(ok AND ((qt IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND TRY_CAST(j->>'$[#-1]' AS DOUBLE) = 0)
                        OR (qt = 'BOOLEAN' AND j->>'$[#-1]' = 'false')), false) AS quality_ok
FROM t
"""

REGISTRY_KEYS_SQL = (
    "SELECT lower(strip_accents(rtrim(wsi))) AS k, arg_min(gh_id, id) AS gh_id FROM station_registry GROUP BY 1"
)

