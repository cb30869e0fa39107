SELECT card_key, account_num, client_id, passport_num, fio, phone FROM owners
