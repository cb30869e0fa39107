SELECT transaction_id, count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal)) AS variants, count(DISTINCT source_file) AS files FROM card_transactions GROUP BY transaction_id HAVING count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal)) >= 2
