SELECT t.id AS tour_id, t.name AS tour_name,
  'A:$' || CAST(CAST(COALESCE(t.adult_price, 0) AS DECIMAL(24,2)) AS VARCHAR) || ' S:$' || CAST(CAST(COALESCE(t.senior_price, 0) AS DECIMAL(24,2)) AS VARCHAR) || ' Y:$' || CAST(CAST(COALESCE(t.youth_price, 0) AS DECIMAL(24,2)) AS VARCHAR) || ' C:$' || CAST(CAST(COALESCE(t.child_price, 0) AS DECIMAL(24,2)) AS VARCHAR) AS pricing,
  f.id AS fee_id, f.name || ' ($' || CAST(CAST(COALESCE(f.per_person_amount, 0) AS DECIMAL(24,2)) AS VARCHAR) || ')' AS fee_label,
  EXISTS (SELECT 1 FROM tour_fees b WHERE b.tour_id = t.id AND b.fee_id = f.id) AS assigned
FROM tours t CROSS JOIN fees f
