WITH timed AS (
    SELECT path, modification_time AT TIME ZONE 'UTC' AS modification_time, length,
           coalesce(try_strptime(regexp_extract(path, 'vp_(\d{8}T\d{6}Z)', 1), '%Y%m%dT%H%M%SZ'),
                    modification_time AT TIME ZONE 'UTC') AS fetch_time
    FROM feed_frames
)
SELECT path, fetch_time, modification_time, length,
       (epoch_us(modification_time) - epoch_us(fetch_time)) / 1000000.0 AS landing_delay_seconds
FROM timed
