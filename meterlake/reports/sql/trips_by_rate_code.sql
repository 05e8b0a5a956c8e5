SELECT code AS ratecodeid, ratedescription, count(source_date) AS trip_count,
       coalesce(round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2), 0)::DOUBLE AS revenue
FROM (SELECT unnest(range(1, 7)) AS code,
             unnest(['Standard rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated fare', 'Group ride']) AS ratedescription)
LEFT JOIN trips ON trunc(trips.ratecodeid) = code
GROUP BY code, ratedescription
