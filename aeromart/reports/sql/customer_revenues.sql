SELECT customer_id, sum(paid)::BIGINT AS revenue
FROM ${priced_sales} WHERE customer_id IS NOT NULL GROUP BY ALL
