SELECT *, coalesce(quantity, 0) AS sold, price_baht * coalesce(quantity, 0) AS paid
FROM ${booking_with_flight}
