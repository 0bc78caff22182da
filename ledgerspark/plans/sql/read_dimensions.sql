SELECT id, name, CAST(COALESCE(adult_price,0) AS DECIMAL(14,2)) AS adult_price, CAST(COALESCE(senior_price,0) AS DECIMAL(14,2)) AS senior_price, CAST(COALESCE(youth_price,0) AS DECIMAL(14,2)) AS youth_price, CAST(COALESCE(child_price,0) AS DECIMAL(14,2)) AS child_price FROM tours
