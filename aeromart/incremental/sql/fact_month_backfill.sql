SELECT date_trunc('month', departing_timestamp)::DATE AS departure_month,
       year(departing_timestamp) = 2024 AS reloaded,
       count(*) AS row_count, sum(sold)::BIGINT AS seats, sum(paid)::BIGINT AS revenue
FROM ${priced_sales}
GROUP BY ALL
