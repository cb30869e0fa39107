SELECT amount AS raw_amount, regexp_replace(replace(amount, ',', '.'), '[^0-9.]', '', 'g') AS cleaned, CASE WHEN amount IS NOT NULL AND regexp_full_match(regexp_replace(replace(amount, ',', '.'), '[^0-9.]', '', 'g'), '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(regexp_replace(replace(amount, ',', '.'), '[^0-9.]', '', 'g') AS DECIMAL(18, 2)) END AS amt, amount IS NULL OR regexp_full_match(regexp_replace(replace(amount, ',', '.'), '[^0-9.]', '', 'g'), '[0-9]+(\.[0-9]{1,2})?') AS castable FROM (SELECT DISTINCT amount FROM card_transactions)
