-- Readings flattened: weather, pollution and place fields, times split into UTC date and time.
WITH r AS (
    SELECT *, 
        CASE WHEN regexp_full_match(pollution_ts, '\d+') THEN make_timestamp(CAST(pollution_ts AS BIGINT) * 1000000)
             ELSE TRY_CAST(strptime(regexp_replace(pollution_ts, '(\.\d+)?Z$', ''), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) END AS p_ts,
        CASE WHEN regexp_full_match(weather_ts, '\d+') THEN make_timestamp(CAST(weather_ts AS BIGINT) * 1000000)
             ELSE TRY_CAST(strptime(regexp_replace(weather_ts, '(\.\d+)?Z$', ''), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) END AS w_ts,
        json_extract(body, '$') IS NOT NULL AS _x
    FROM (
        SELECT s.*, b.body FROM (@readings@) s
        JOIN (SELECT DISTINCT request_id, body FROM air_replies) b USING (request_id)
    )
), flags AS (
    SELECT r.*,
        json_type(CASE WHEN coalesce(json_type(body, '$.data.list'), 'NULL') = 'NULL' THEN json_extract(body, '$.data')
                       ELSE json_extract(body, '$.data.list[' || rec_pos || ']') END, '$.current.weather') AS wt,
        json_type(CASE WHEN coalesce(json_type(body, '$.data.list'), 'NULL') = 'NULL' THEN json_extract(body, '$.data')
                       ELSE json_extract(body, '$.data.list[' || rec_pos || ']') END, '$.current.pollution') AS pt
    FROM r
)
SELECT request_id, rec_pos,
       CASE WHEN coalesce(wt, 'NULL') <> 'NULL' THEN tp END AS temp_c,
       CASE WHEN coalesce(wt, 'NULL') <> 'NULL' THEN pr END AS pressure_hpa,
       CASE WHEN coalesce(wt, 'NULL') <> 'NULL' THEN hu END AS humidity_perc,
       CASE WHEN coalesce(wt, 'NULL') <> 'NULL' THEN ws END AS wind_speed_m_s,
       CASE WHEN coalesce(wt, 'NULL') <> 'NULL' THEN wd END AS wind_direction_deg,
       CASE WHEN coalesce(wt, 'NULL') <> 'NULL' THEN 'https://airvisual.com/images/' || ic || '.png' END AS icon,
       CASE WHEN coalesce(pt, 'NULL') <> 'NULL' THEN aqius END AS aqi_us_epa,
       CASE WHEN coalesce(pt, 'NULL') <> 'NULL' THEN aqicn END AS aqi_china_mep,
       CASE WHEN coalesce(pt, 'NULL') <> 'NULL' THEN mainus END AS main_pollutant_us,
       CASE WHEN coalesce(pt, 'NULL') <> 'NULL' THEN maincn END AS main_pollutant_cn,
       country, state, city,
       {'lat': coordinates[1], 'lon': coordinates[-1]} AS coord,
       CASE WHEN coalesce(pt, 'NULL') <> 'NULL' THEN CAST(p_ts AS DATE) END AS pollution_date,
       CASE WHEN coalesce(pt, 'NULL') <> 'NULL' THEN strftime(p_ts, '%H:%M:%S') END AS pollution_time,
       CASE WHEN coalesce(wt, 'NULL') <> 'NULL' THEN CAST(w_ts AS DATE) END AS weather_date,
       CASE WHEN coalesce(wt, 'NULL') <> 'NULL' THEN strftime(w_ts, '%H:%M:%S') END AS weather_time
FROM flags
