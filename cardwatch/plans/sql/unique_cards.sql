SELECT DISTINCT a.client AS client_id, c.cards_num AS card_num FROM cd_versions c JOIN ac_versions a ON a.account_num = c.account_num AND NOT a.deleted_flg JOIN cl_versions p ON p.client_id = a.client AND NOT p.deleted_flg
