SELECT source_file, transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, count(*) AS copies FROM card_transactions GROUP BY ALL HAVING count(*) > 1
