SELECT paymenttypeid, paymenttype, count(source_date) AS trip_count,
       coalesce(round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2), 0)::DOUBLE AS revenue
FROM (SELECT unnest(range(1, 7)) AS paymenttypeid,
             unnest(['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip']) AS paymenttype)
LEFT JOIN trips ON payment_type = paymenttypeid
GROUP BY ALL
