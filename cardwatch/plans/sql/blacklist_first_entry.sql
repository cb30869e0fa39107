SELECT passport_num, min(entry_dt) AS first_entry_dt, count(*) AS entries FROM blacklist_fact WHERE passport_num IS NOT NULL GROUP BY passport_num
