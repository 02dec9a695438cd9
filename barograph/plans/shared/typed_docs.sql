-- The stored documents that have a time, with numeric metrics and whether all four are there.
WITH spelled AS (
    SELECT * EXCLUDE (temperature_c, humidity, pressure_mb, wind_kph),
           nullif(TRY_CAST(COLUMNS(['temperature_c', 'humidity', 'pressure_mb', 'wind_kph'])
                           AS DOUBLE), 'NaN'),
           regexp_extract(timestamp,
               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
               ['clock', 'zone']) AS iso
    FROM history_docs
), timed AS (
    SELECT *, coalesce(native_time,
                       TRY_CAST(iso.clock || if(iso.zone = '', 'Z', iso.zone) AS TIMESTAMPTZ))
                  AT TIME ZONE 'UTC' AS moment
    FROM spelled
)
SELECT object_id, moment AS timestamp, location, temperature_c, humidity, pressure_mb, wind_kph,
       condition, extra, list_count([temperature_c, humidity, pressure_mb, wind_kph]) = 4 AS usable
FROM timed
WHERE moment IS NOT NULL
