WITH visits AS (
  SELECT *, count(*) OVER (PARTITION BY airport) AS visitors
  FROM (SELECT DISTINCT customer_id, destination_airport AS airport
        FROM ${booking_with_flight} WHERE customer_id IS NOT NULL)
)
SELECT a.airport AS airport_a, b.airport AS airport_b, count(*) AS customers_both,
       a.visitors AS customers_a, b.visitors AS customers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM visits) / (a.visitors * b.visitors)
         AS lift
FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.airport < b.airport
GROUP BY a.airport, b.airport, a.visitors, b.visitors
HAVING count(*) >= 3
