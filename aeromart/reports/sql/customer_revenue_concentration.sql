SELECT *, row_number() OVER best_first AS position,
       sum(revenue) OVER best_first::BIGINT AS cumulative_revenue,
       sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM ${customer_revenues}
WINDOW best_first AS (ORDER BY revenue DESC, customer_id)
