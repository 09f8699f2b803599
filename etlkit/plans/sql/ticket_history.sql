-- One history string per ticket: labels in timeline order joined by ' || '.
WITH lab AS (
  SELECT ticket_id, restime, raw_status, raw_group_name,
         strftime(status_time, '%d.%m.%Y %H.%M') || ' | ' ||
         CASE status WHEN 'Зарегистрирован' THEN 'З' WHEN 'Назначен' THEN 'Н'
                     WHEN 'В работе' THEN 'ВР' WHEN 'Решен' THEN 'Р'
                     WHEN 'Исследование ситуации' THEN 'ИС' WHEN 'Закрыт' THEN 'ЗТ'
                     ELSE status END || ' | ' || group_name AS label
  FROM ({shared_ticket_timeline}) tl)
SELECT ticket_id,
       string_agg(label, ' || ' ORDER BY restime, raw_status NULLS FIRST,
                  raw_group_name NULLS FIRST) AS history
FROM lab GROUP BY ticket_id
