WITH bookings AS (
  SELECT regexp_replace(replace(booking_id, '#', ''), '^\s+|\s+$', '', 'g') AS booking_id,
         COALESCE(lower(regexp_replace(cancelled, '^\s+|\s+$', '', 'g')) IN ('yes', 'cancelled'), false) AS is_cancelled,
         COALESCE(lower(regexp_replace(paid_status, '^\s+|\s+$', '', 'g')) IN ('paid'), false) AS is_paid,
         contact, item, pax,
         (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(total_tax, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(total_tax, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS total_tax, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(amount_due, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(amount_due, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS amount_due, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(tax_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS tax_paid, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_replace(regexp_replace(subtotal_paid, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(14,2)) END) AS subtotal_paid,
         created_at_date, start_date
  FROM booking_export) SELECT * FROM bookings
