-- Traffic source per distinct checkout referrer; the brand is 'acme'.
SELECT referrer_url,
       CASE WHEN referrer_url IS NULL OR referrer_url = '' THEN 'Direct'
            WHEN lower(referrer_url) LIKE '%google%' THEN 'Google'
            WHEN lower(referrer_url) LIKE '%facebook%' THEN 'Facebook'
            WHEN lower(referrer_url) LIKE '%instagram%' THEN 'Instagram'
            WHEN lower(referrer_url) LIKE '%youtube%' THEN 'YouTube'
            WHEN lower(referrer_url) LIKE '%bing%' THEN 'Bing'
            WHEN lower(referrer_url) LIKE '%yahoo%' THEN 'Yahoo'
            WHEN lower(referrer_url) LIKE '%acme%' THEN 'Internal'
            ELSE 'Other' END AS traffic_source
FROM (SELECT DISTINCT referrer_url FROM raw_events WHERE collection = 'checkout_success')
