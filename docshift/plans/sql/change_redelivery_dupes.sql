SELECT change_id, any_value(_id) AS _id, count(*) AS copies FROM doc_changes GROUP BY change_id HAVING count(*) > 1
