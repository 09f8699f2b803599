-- Every timeline row labelled 'dd.MM.yyyy HH.mm | code | group'.
WITH lab AS (
  SELECT ticket_id, strftime(status_time, '%d.%m.%Y %H.%M') AS status_time, group_name,
         CASE status WHEN 'Зарегистрирован' THEN 'З' WHEN 'Назначен' THEN 'Н'
                     WHEN 'В работе' THEN 'ВР' WHEN 'Решен' THEN 'Р'
                     WHEN 'Исследование ситуации' THEN 'ИС' WHEN 'Закрыт' THEN 'ЗТ'
                     ELSE status END AS status
  FROM ({shared_ticket_timeline}) tl)
SELECT ticket_id, status_time, group_name, status,
       status_time || ' | ' || status || ' | ' || group_name AS label
FROM lab
