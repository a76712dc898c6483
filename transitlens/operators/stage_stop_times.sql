SELECT trip_id, stop_id, stop_sequence, CASE WHEN regexp_full_match(trim(arrival_time), '(\d+):([0-5]\d):([0-5]\d)') THEN to_seconds(CAST(split_part(trim(arrival_time), ':', 1) AS BIGINT) * 3600 + CAST(split_part(trim(arrival_time), ':', 2) AS BIGINT) * 60 + CAST(split_part(trim(arrival_time), ':', 3) AS BIGINT)) END AS scheduled_arrival_time, CASE WHEN regexp_full_match(trim(departure_time), '(\d+):([0-5]\d):([0-5]\d)') THEN to_seconds(CAST(split_part(trim(departure_time), ':', 1) AS BIGINT) * 3600 + CAST(split_part(trim(departure_time), ':', 2) AS BIGINT) * 60 + CAST(split_part(trim(departure_time), ':', 3) AS BIGINT)) END AS scheduled_departure_time FROM stop_times
