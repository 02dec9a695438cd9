-- Every message with its JSON object and its own ISO time, each null if it has none.
WITH texts AS (
    SELECT message_id, received_at AT TIME ZONE 'UTC' AS received_at, value,
           TRY_CAST(try(decode(value)) AS JSON) AS parsed
    FROM weather_messages
), objects AS (
    SELECT * EXCLUDE (parsed), if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc FROM texts
), spelled AS (
    SELECT *, regexp_extract(doc ->> 'timestamp',
               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
               ['clock', 'zone']) AS iso
    FROM objects
)
SELECT * EXCLUDE (iso),
       TRY_CAST(iso.clock || if(iso.zone = '', 'Z', iso.zone) AS TIMESTAMPTZ)
           AT TIME ZONE 'UTC' AS sent_at
FROM spelled
