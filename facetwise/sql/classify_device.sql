-- Device family per distinct checkout user agent.
SELECT user_agent,
       CASE WHEN lower(user_agent) LIKE '%mobile%' THEN 'Mobile'
            WHEN lower(user_agent) LIKE '%tablet%' OR lower(user_agent) LIKE '%ipad%' THEN 'Tablet'
            ELSE 'Desktop' END AS device_type
FROM (SELECT DISTINCT user_agent FROM raw_events WHERE collection = 'checkout_success')
