WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', booking_timestamp)::DATE AS month
  FROM ${booking_with_flight} WHERE customer_id IS NOT NULL
), calendar AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
  FROM active
), standings AS (
  SELECT c.month, bool_or(a.month = c.month) AS books,
         min(nullif(date_diff('month', a.month, c.month), 0)) AS months_since
  FROM calendar c JOIN active a ON a.month <= c.month
  GROUP BY c.month, a.customer_id
)
SELECT month,
       count(*) FILTER (books AND months_since IS NULL) AS new,
       count(*) FILTER (books AND months_since <= 13) AS kept,
       count(*) FILTER (books AND months_since > 13) AS won_back,
       count(*) FILTER (NOT books AND months_since = 13) AS lapsed,
       count(*) FILTER (books OR months_since <= 12) AS customer_base
FROM standings
GROUP BY month
HAVING customer_base + lapsed > 0
