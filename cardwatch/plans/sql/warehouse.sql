-- Reference definitions of the loaded warehouse for DuckDB, over views named
-- after the raw tables.  They follow the loading rules literally: type-2
-- histories walk each key's snapshots one at a time with a recursive query,
-- and facts keep the first batch that stages a row.
files AS (
    SELECT path, size_bytes, modified_at, regexp_extract(path, '([^/]*)$', 1) AS name
    FROM landed_files
),
discovered AS (
    SELECT path, feed,
           CASE feed WHEN 'transactions' THEN ends_with(name, '.txt') ELSE ends_with(name, '.xlsx') END AS readable,
           size_bytes, CAST(modified_at AS TIMESTAMP) AS modified_at, name,
           CASE feed WHEN 'transactions' THEN '^transactions_(\d{2})(\d{2})(\d{4}).txt'
                     WHEN 'blacklist' THEN '^passport_blacklist_(\d{2})(\d{2})(\d{4}).xlsx'
                     ELSE '^terminals_(\d{2})(\d{2})(\d{4}).xlsx' END AS pattern
    FROM (
        SELECT *, CASE
            WHEN regexp_matches(name, '^transactions_(\d{2})(\d{2})(\d{4}).txt') THEN 'transactions'
            WHEN regexp_matches(name, '^passport_blacklist_(\d{2})(\d{2})(\d{4}).xlsx') THEN 'blacklist'
            WHEN regexp_matches(name, '^terminals_(\d{2})(\d{2})(\d{4}).xlsx') THEN 'terminals'
        END AS feed
        FROM files WHERE size_bytes > 0
    ) WHERE feed IS NOT NULL
),
dated AS (
    SELECT path, feed,
           TRY_CAST(regexp_extract(name, pattern, 3) || '-' || regexp_extract(name, pattern, 2) || '-'
                    || regexp_extract(name, pattern, 1) AS DATE) AS batch_date,
           modified_at
    FROM discovered WHERE readable
),
batches AS (
    SELECT path, feed, batch_date, batch_date IS NOT NULL AS valid,
           coalesce(batch_date IS NOT NULL AND path = max(path) OVER (PARTITION BY feed, batch_date), false) AS chosen
    FROM dated
),
calendar AS (
    SELECT batch_date, CAST(row_number() OVER (ORDER BY batch_date) AS INTEGER) AS batch_order,
           has_tx
    FROM (SELECT batch_date, bool_or(feed = 'transactions') AS has_tx FROM batches WHERE chosen GROUP BY batch_date)
),
chosen AS (
    SELECT b.path, b.feed, b.batch_date, c.batch_order FROM batches b JOIN calendar c USING (batch_date) WHERE b.chosen
),
cutoffs AS (
    SELECT batch_order, batch_date,
           CAST(max(CASE WHEN has_tx THEN batch_date END) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS TIMESTAMP) AS cutoff
    FROM calendar
),
tx_lines AS (
    SELECT t.*, c.batch_date, c.batch_order,
           regexp_replace(replace(t.amount, ',', '.'), '[^0-9.]', '', 'g') AS cleaned
    FROM card_transactions t JOIN chosen c ON c.feed = 'transactions' AND t.source_file = c.path
),
tx_checked AS (
    SELECT *,
           (amount IS NULL OR regexp_full_match(cleaned, '[0-9]+(\.[0-9]{1,2})?')) AS amount_ok,
           (transaction_date IS NULL OR (regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                AND try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS date_ok,
           coalesce(length(transaction_id) <= 11, true) AND coalesce(length(card_num) <= 20, true)
             AND coalesce(length(oper_type) <= 8, true) AND coalesce(length(oper_result) <= 7, true)
             AND coalesce(length(terminal) <= 5, true) AS length_ok
    FROM tx_lines
),
tx_staged AS (
    SELECT transaction_id AS trans_id, try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS trans_date,
           card_num, oper_type,
           CASE WHEN amount IS NULL THEN NULL ELSE TRY_CAST(cleaned AS DECIMAL(18, 2)) END AS amt,
           oper_result, terminal, batch_order, batch_date, source_file
    FROM tx_checked WHERE amount_ok AND date_ok AND length_ok
),
tx_rows AS (
    SELECT DISTINCT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, batch_order FROM tx_staged
),
tx_single AS (
    SELECT trans_id, batch_order FROM tx_rows GROUP BY trans_id, batch_order HAVING count(*) = 1
),
tx_first AS (
    SELECT trans_id, min(batch_order) AS batch_order FROM tx_single GROUP BY trans_id
),
fact AS (
    SELECT r.trans_id, r.trans_date, r.card_num, r.oper_type, r.amt, r.oper_result, r.terminal,
           r.batch_order AS load_order
    FROM tx_rows r JOIN tx_first f ON r.trans_id = f.trans_id AND r.batch_order = f.batch_order
),
bl_staged AS (
    SELECT b.passport AS passport_num, CAST(b.date AS DATE) AS entry_dt, c.batch_order
    FROM blacklist_files b JOIN chosen c ON c.feed = 'blacklist' AND b.source_file = c.path
),
bl_first AS (
    SELECT passport_num, entry_dt, min(batch_order) AS first_order FROM bl_staged GROUP BY passport_num, entry_dt
),
blacklist_fact AS (
    SELECT s.passport_num, s.entry_dt, s.batch_order AS load_order
    FROM bl_staged s JOIN bl_first f
      ON s.passport_num IS NOT DISTINCT FROM f.passport_num AND s.entry_dt IS NOT DISTINCT FROM f.entry_dt
     AND s.batch_order = f.first_order
),
cl_snap AS (
    SELECT client_id AS k, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
           CAST(update_dt AS DATE) AS vdate, snapshot_date,
           row_number() OVER (PARTITION BY client_id ORDER BY snapshot_date) AS i
    FROM (SELECT DISTINCT * FROM bank_clients)
),
cl_walk AS (
    SELECT k, i, 0 AS ver, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
           coalesce(vdate, DATE '1900-01-01') AS eff_from, false AS differs, false AS applied
    FROM cl_snap WHERE i = 1
    UNION ALL
    SELECT k, i, ver + CAST(applied AS INTEGER),
           CASE WHEN applied THEN s_last_name ELSE last_name END,
           CASE WHEN applied THEN s_first_name ELSE first_name END,
           CASE WHEN applied THEN s_patronymic ELSE patronymic END,
           CASE WHEN applied THEN s_date_of_birth ELSE date_of_birth END,
           CASE WHEN applied THEN s_passport_num ELSE passport_num END,
           CASE WHEN applied THEN s_passport_valid_to ELSE passport_valid_to END,
           CASE WHEN applied THEN s_phone ELSE phone END,
           CASE WHEN applied THEN s_vdate ELSE eff_from END,
           differs, applied
    FROM (
        SELECT w.k, s.i, w.ver, w.last_name, w.first_name, w.patronymic, w.date_of_birth, w.passport_num,
               w.passport_valid_to, w.phone, w.eff_from,
               s.last_name AS s_last_name, s.first_name AS s_first_name, s.patronymic AS s_patronymic,
               s.date_of_birth AS s_date_of_birth, s.passport_num AS s_passport_num,
               s.passport_valid_to AS s_passport_valid_to, s.phone AS s_phone, s.vdate AS s_vdate, d.differs,
               d.differs AND s.vdate IS NOT NULL AND s.vdate >= w.eff_from AS applied
        FROM cl_walk w JOIN cl_snap s ON s.k = w.k AND s.i = w.i + 1,
        LATERAL (SELECT coalesce(w.last_name <> s.last_name, false) OR coalesce(w.first_name <> s.first_name, false)
                     OR coalesce(w.patronymic <> s.patronymic, false) OR coalesce(w.date_of_birth <> s.date_of_birth, false)
                     OR coalesce(w.passport_num <> s.passport_num, false)
                     OR coalesce(w.passport_valid_to <> s.passport_valid_to, false)
                     OR coalesce(w.phone <> s.phone, false) AS differs) d
    )
),
cl_versions AS (
    SELECT k AS client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
           eff_from AS effective_from,
           coalesce(lead(eff_from) OVER (PARTITION BY k ORDER BY ver), DATE '3000-01-01') AS effective_to,
           lead(eff_from) OVER (PARTITION BY k ORDER BY ver) IS NOT NULL AS deleted_flg
    FROM (SELECT * FROM cl_walk QUALIFY row_number() OVER (PARTITION BY k, ver ORDER BY i) = 1)
),
ac_snap AS (
    SELECT account AS k, valid_to, client, CAST(update_dt AS DATE) AS vdate, snapshot_date,
           row_number() OVER (PARTITION BY account ORDER BY snapshot_date) AS i
    FROM (SELECT DISTINCT * FROM bank_accounts)
),
ac_walk AS (
    SELECT k, i, 0 AS ver, valid_to, client, coalesce(vdate, DATE '1900-01-01') AS eff_from
    FROM ac_snap WHERE i = 1
    UNION ALL
    SELECT k, i, ver + CAST(applied AS INTEGER),
           CASE WHEN applied THEN s_valid_to ELSE valid_to END,
           CASE WHEN applied THEN s_client ELSE client END,
           CASE WHEN applied THEN s_vdate ELSE eff_from END
    FROM (
        SELECT w.k, s.i, w.ver, w.valid_to, w.client, w.eff_from, s.valid_to AS s_valid_to, s.client AS s_client,
               s.vdate AS s_vdate,
               (coalesce(w.valid_to <> s.valid_to, false) OR coalesce(w.client <> s.client, false))
                 AND s.vdate IS NOT NULL AND s.vdate >= w.eff_from AS applied
        FROM ac_walk w JOIN ac_snap s ON s.k = w.k AND s.i = w.i + 1
    )
),
ac_versions AS (
    SELECT k AS account_num, valid_to, client, eff_from AS effective_from,
           coalesce(lead(eff_from) OVER (PARTITION BY k ORDER BY ver), DATE '3000-01-01') AS effective_to,
           lead(eff_from) OVER (PARTITION BY k ORDER BY ver) IS NOT NULL AS deleted_flg
    FROM (SELECT * FROM ac_walk QUALIFY row_number() OVER (PARTITION BY k, ver ORDER BY i) = 1)
),
cd_snap AS (
    SELECT card_num AS k, account, CAST(update_dt AS DATE) AS vdate, snapshot_date,
           row_number() OVER (PARTITION BY card_num ORDER BY snapshot_date) AS i
    FROM (SELECT DISTINCT * FROM bank_cards)
),
cd_walk AS (
    SELECT k, i, 0 AS ver, account, coalesce(vdate, DATE '1900-01-01') AS eff_from
    FROM cd_snap WHERE i = 1
    UNION ALL
    SELECT k, i, ver + CAST(applied AS INTEGER),
           CASE WHEN applied THEN s_account ELSE account END,
           CASE WHEN applied THEN s_vdate ELSE eff_from END
    FROM (
        SELECT w.k, s.i, w.ver, w.account, w.eff_from, s.account AS s_account, s.vdate AS s_vdate,
               coalesce(w.account <> s.account, false) AND s.vdate IS NOT NULL AND s.vdate >= w.eff_from AS applied
        FROM cd_walk w JOIN cd_snap s ON s.k = w.k AND s.i = w.i + 1
    )
),
cd_versions AS (
    SELECT k AS cards_num, account AS account_num, eff_from AS effective_from,
           coalesce(lead(eff_from) OVER (PARTITION BY k ORDER BY ver), DATE '3000-01-01') AS effective_to,
           lead(eff_from) OVER (PARTITION BY k ORDER BY ver) IS NOT NULL AS deleted_flg
    FROM (SELECT * FROM cd_walk QUALIFY row_number() OVER (PARTITION BY k, ver ORDER BY i) = 1)
),
tm_staged AS (
    SELECT DISTINCT t.terminal_id, t.terminal_type, t.terminal_city, t.terminal_address, c.batch_date, c.batch_order
    FROM terminal_files t JOIN chosen c ON c.feed = 'terminals' AND t.source_file = c.path
    WHERE t.terminal_id IS NOT NULL
),
tm_snap AS (
    SELECT terminal_id AS k, terminal_type, terminal_city, terminal_address, batch_date AS vdate,
           row_number() OVER (PARTITION BY terminal_id ORDER BY batch_order) AS i
    FROM tm_staged
    WHERE (terminal_id, batch_order) IN (
        SELECT terminal_id, batch_order FROM tm_staged GROUP BY terminal_id, batch_order HAVING count(*) = 1)
),
tm_walk AS (
    SELECT k, i, 0 AS ver, terminal_type, terminal_city, terminal_address, vdate AS eff_from
    FROM tm_snap WHERE i = 1
    UNION ALL
    SELECT k, i, ver + CAST(applied AS INTEGER),
           CASE WHEN applied THEN s_type ELSE terminal_type END,
           CASE WHEN applied THEN s_city ELSE terminal_city END,
           CASE WHEN applied THEN s_address ELSE terminal_address END,
           CASE WHEN applied THEN s_vdate ELSE eff_from END
    FROM (
        SELECT w.k, s.i, w.ver, w.terminal_type, w.terminal_city, w.terminal_address, w.eff_from,
               s.terminal_type AS s_type, s.terminal_city AS s_city, s.terminal_address AS s_address,
               s.vdate AS s_vdate,
               (coalesce(w.terminal_type <> s.terminal_type, false) OR coalesce(w.terminal_city <> s.terminal_city, false)
                 OR coalesce(w.terminal_address <> s.terminal_address, false)) AND s.vdate >= w.eff_from AS applied
        FROM tm_walk w JOIN tm_snap s ON s.k = w.k AND s.i = w.i + 1
    )
),
tm_versions AS (
    SELECT k AS terminal_id, terminal_type, terminal_city, terminal_address, eff_from AS effective_from,
           coalesce(lead(eff_from) OVER (PARTITION BY k ORDER BY ver), DATE '3000-01-01') AS effective_to,
           lead(eff_from) OVER (PARTITION BY k ORDER BY ver) IS NOT NULL AS deleted_flg
    FROM (SELECT * FROM tm_walk QUALIFY row_number() OVER (PARTITION BY k, ver ORDER BY i) = 1)
),
owners AS (
    SELECT trim(c.cards_num, ' ') AS card_key, c.cards_num, a.account_num, a.valid_to, p.client_id, p.passport_num,
           p.passport_valid_to,
           concat_ws(' ', coalesce(p.last_name, ''), coalesce(p.first_name, ''), coalesce(p.patronymic, '')) AS fio,
           p.phone
    FROM cd_versions c
    JOIN ac_versions a ON a.account_num = c.account_num AND NOT a.deleted_flg
    JOIN cl_versions p ON p.client_id = a.client AND NOT p.deleted_flg
    WHERE NOT c.deleted_flg
)
