SELECT passport_num, count(DISTINCT client_id) AS clients FROM cl_versions WHERE NOT deleted_flg AND passport_num IS NOT NULL GROUP BY passport_num HAVING count(DISTINCT client_id) >= 2
