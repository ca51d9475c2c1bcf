SELECT country_code,
       rank() OVER (PARTITION BY country_code ORDER BY revenue DESC)::INTEGER AS position,
       customer_id, first_name, last_name, email, revenue
FROM airline_customers JOIN ${customer_revenues} USING (customer_id)
QUALIFY position <= 5
