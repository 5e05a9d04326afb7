-- IP-location rows that place an address.
SELECT ip, city, region, country_short
FROM ip_locations
WHERE ip IS NOT NULL
  AND country_short NOT IN ('-', 'INVALID IP ADDRESS', 'IPV6 ADDRESS MISSING IN IPV4 BIN')
