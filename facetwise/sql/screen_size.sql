-- Width and height split at every lower-case x, per distinct checkout resolution.
SELECT resolution,
       CASE WHEN resolution LIKE '%x%' AND regexp_full_match(string_split(resolution, 'x')[1], '[+-]?[0-9]+')
            THEN TRY_CAST(string_split(resolution, 'x')[1] AS BIGINT) END AS screen_width,
       CASE WHEN resolution LIKE '%x%' AND regexp_full_match(string_split(resolution, 'x')[2], '[+-]?[0-9]+')
            THEN TRY_CAST(string_split(resolution, 'x')[2] AS BIGINT) END AS screen_height
FROM (SELECT DISTINCT resolution FROM raw_events WHERE collection = 'checkout_success')
