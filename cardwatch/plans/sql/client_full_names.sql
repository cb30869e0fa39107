SELECT client_id, concat_ws(' ', coalesce(last_name, ''), coalesce(first_name, ''), coalesce(patronymic, '')) AS fio FROM cl_versions WHERE NOT deleted_flg
