"""Pieces of DuckDB SQL shared by the statements that say, independently
of Spark, what each job returns; the test suite runs them over the same
tables and compares."""

from __future__ import annotations

from tremorlake.functions.text import PY_WHITESPACE

# A SQL string literal holding the characters Python's str.strip() removes.
WS_LITERAL = "'" + PY_WHITESPACE + "'"


def region_sql(place: str = "properties_place") -> str:
    """Region of a place text: after the last comma, Python-stripped."""
    return f"trim(regexp_extract({place}, '[^,]*$'), {WS_LITERAL})"


def ms_ts(ms: str) -> str:
    """Epoch milliseconds as a UTC wall-clock timestamp."""
    return f"make_timestamp(({ms}) * 1000)"


def endtime_sql(url: str = "metadata_url") -> str:
    return f"CAST(NULLIF(regexp_extract({url}, '[?&]endtime=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') AS DATE)"


def date_ms(d: str) -> str:
    return f"(epoch_ms(CAST({d} AS TIMESTAMP)))"


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# Both staged groups on the staged types, NaN as null.
STAGED_UNION_SQL = """
SELECT type, id, properties_mag, properties_place, properties_time, properties_updated,
       CAST(properties_tz AS BIGINT) AS properties_tz, properties_url, properties_detail,
       CAST(properties_felt AS BIGINT) AS properties_felt,
       {cdi} AS properties_cdi, {mmi} AS properties_mmi,
       CAST(properties_alert AS VARCHAR) AS properties_alert, properties_status,
       properties_tsunami, properties_sig, properties_net, properties_code, properties_ids,
       properties_sources, properties_types, CAST(properties_nst AS BIGINT) AS properties_nst,
       {dmin} AS properties_dmin, {rms} AS properties_rms, {gap} AS properties_gap,
       properties_magType, properties_type, properties_title, geometry_type,
       {lat} AS geometry_coordinates_latitude, {lon} AS geometry_coordinates_longitude,
       {dep} AS geometry_coordinates_depth,
       metadata_generated, metadata_url, metadata_title, CAST(metadata_status AS VARCHAR) AS metadata_status,
       metadata_api, metadata_count, window_start
FROM {{table}}
"""


def staged_union_sql() -> str:
    fmt = {
        "cdi": nan_null("properties_cdi"),
        "mmi": nan_null("properties_mmi"),
        "dmin": nan_null("properties_dmin"),
        "rms": nan_null("properties_rms"),
        "gap": nan_null("properties_gap"),
        "lat": nan_null("geometry_coordinates_latitude"),
        "lon": nan_null("geometry_coordinates_longitude"),
        "dep": nan_null("geometry_coordinates_depth"),
    }
    body = STAGED_UNION_SQL.format(**fmt)
    legacy = body.format(table="staged_events_legacy").replace(
        "CAST(properties_felt AS BIGINT)", "TRY_CAST(properties_felt AS BIGINT)"
    ).replace("CAST(properties_nst AS BIGINT)", "TRY_CAST(properties_nst AS BIGINT)")
    return f"({body.format(table='staged_events')} UNION ALL {legacy})"


def current_events_sql(keep_deleted: bool = False) -> str:
    """One row per id, newest staged revision, as clean events."""
    deleted = "" if keep_deleted else "WHERE properties_status IS DISTINCT FROM 'deleted'"
    return f"""
(SELECT id, {ms_ts('properties_time')} AS time, {ms_ts('properties_updated')} AS updated,
        properties_time AS time_ms, properties_updated AS updated_ms,
        properties_mag AS mag, properties_place AS place, properties_status AS status,
        properties_net AS net, properties_type AS type, properties_magType AS magType,
        properties_felt AS felt, properties_cdi AS cdi, properties_sig AS sig,
        properties_alert AS alert, properties_tsunami AS tsunami, properties_ids AS ids,
        {region_sql()} AS region,
        geometry_coordinates_longitude AS latitude, geometry_coordinates_latitude AS longitude,
        geometry_coordinates_depth AS depth, metadata_generated, window_start
 FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY properties_updated DESC NULLS LAST,
                 metadata_generated DESC NULLS LAST, window_start DESC NULLS LAST) AS rn
       FROM {staged_union_sql()} WHERE properties_time IS NOT NULL) s
 WHERE rn = 1 {('AND' + deleted[5:]) if deleted else ''})
"""


def warehouse_rows_sql(source: str, carry: str = "") -> str:
    """Staged rows of ``source`` inside their window, as warehouse rows."""
    return f"""
(SELECT id, properties_mag AS mag, properties_place AS place, {ms_ts('properties_time')} AS time,
        {ms_ts('properties_updated')} AS updated, CAST(properties_tz AS VARCHAR) AS tz, properties_url AS url,
        properties_detail AS detail, properties_felt AS felt, properties_cdi AS cdi, properties_mmi AS mmi,
        properties_alert AS alert, properties_status AS status, properties_tsunami AS tsunami,
        properties_sig AS sig, properties_net AS net, properties_code AS code, properties_ids AS ids,
        properties_sources AS sources, properties_types AS types, properties_nst AS nst,
        properties_dmin AS dmin, properties_rms AS rms, properties_gap AS gap, properties_magType AS magType,
        properties_type AS type, properties_title AS title,
        geometry_coordinates_longitude AS geometry_coordinates_latitude,
        geometry_coordinates_latitude AS geometry_coordinates_longitude, geometry_coordinates_depth,
        {region_sql()} AS region, CAST(year({ms_ts('properties_time')}) AS INTEGER) AS year,
        CAST({ms_ts('properties_time')} AS DATE) AS event_date {carry}
 FROM {source} s
 WHERE properties_time IS NOT NULL AND properties_time >= {date_ms('window_start')}
   AND properties_time < {date_ms(endtime_sql())})
"""


WAREHOUSE_COLUMN_LIST = (
    "id, mag, place, time, updated, tz, url, detail, felt, cdi, mmi, alert, status, tsunami, sig, net, code, ids, "
    "sources, types, nst, dmin, rms, gap, magType, type, title, geometry_coordinates_latitude, "
    "geometry_coordinates_longitude, geometry_coordinates_depth, region, year, event_date"
)


def _json_cast(path: str, t) -> str:
    from pyspark.sql import types as T

    sql_type = {T.DoubleType: "DOUBLE", T.LongType: "BIGINT", T.StringType: "VARCHAR"}[type(t)]
    return f"TRY_CAST(f ->> '{path}' AS {sql_type})"


def latest_usable_features_sql() -> str:
    """Features of each window's latest attempt, when that attempt is a
    usable FeatureCollection; one row per feature with the staged columns,
    the window, and the document metadata."""
    from tremorlake.schemas import METADATA_FIELDS, PROPERTY_FIELDS

    props = ",\n       ".join(f"{_json_cast('$.properties.' + n, t)} AS properties_{n}" for n, t in PROPERTY_FIELDS)
    meta = ",\n       ".join(
        f"TRY_CAST(body ->> '$.metadata.{n}' AS {'BIGINT' if n in ('generated', 'count') else 'VARCHAR'}) AS metadata_{n}"
        for n, _ in METADATA_FIELDS
    )
    return f"""
(WITH latest AS (
   SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, window_start, window_end
                                             ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM feed_bodies)
   WHERE rn = 1 AND http_status = 200 AND json_valid(body) AND body ->> '$.type' = 'FeatureCollection'
     AND json_type(body, '$.features') = 'ARRAY'),
 feats AS (SELECT feed_id, window_start, window_end, body, unnest(json_extract(body, '$.features[*]')) AS f FROM latest)
 SELECT f ->> '$.type' AS type, f ->> '$.id' AS id,
       {props},
       f ->> '$.geometry.type' AS geometry_type,
       TRY_CAST(f ->> '$.geometry.coordinates[0]' AS DOUBLE) AS geometry_coordinates_latitude,
       TRY_CAST(f ->> '$.geometry.coordinates[1]' AS DOUBLE) AS geometry_coordinates_longitude,
       TRY_CAST(f ->> '$.geometry.coordinates[2]' AS DOUBLE) AS geometry_coordinates_depth,
       {meta},
       window_start, window_end, feed_id
 FROM feats)
"""
