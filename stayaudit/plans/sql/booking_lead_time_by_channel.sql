SELECT channel, CAST(COUNT(*) AS BIGINT) AS bookings, CAST(AVG(lead) AS DOUBLE) AS mean_lead_days,
       CAST(MIN(lead) AS INTEGER) AS min_lead_days, CAST(MAX(lead) AS INTEGER) AS max_lead_days,
       CAST(COUNT(*) FILTER (WHERE lead < 0) AS BIGINT) AS negative
FROM (SELECT channel, _ci - CAST(timezone('UTC', date_time) AS DATE) AS lead FROM scan WHERE _ci IS NOT NULL)
GROUP BY channel
