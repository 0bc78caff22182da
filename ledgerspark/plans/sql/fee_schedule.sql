WITH schedule AS (
  SELECT t.name AS tour_name, f.name AS fee_name, CAST(COALESCE(f.per_person_amount, 0) AS DECIMAL(14,2)) AS per_person_amount
  FROM tour_fees b JOIN tours t ON b.tour_id = t.id JOIN fees f ON b.fee_id = f.id) SELECT * FROM schedule
