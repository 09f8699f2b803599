-- Routes through the abbreviated statuses, with the median hours from first to last change.
WITH c AS (
  SELECT t.ticket_id, t.rn, t.restime, l.code, lag(l.code) OVER (PARTITION BY t.ticket_id ORDER BY t.rn) AS before
  FROM ({shared_ticket_timeline}) t JOIN (SELECT DISTINCT s.status, CASE s.status
         WHEN 'Зарегистрирован' THEN 'З' WHEN 'Назначен' THEN 'Н' WHEN 'В работе' THEN 'ВР'
         WHEN 'Решен' THEN 'Р' WHEN 'Исследование ситуации' THEN 'ИС' WHEN 'Закрыт' THEN 'ЗТ'
         ELSE s.status END AS code FROM ({shared_ticket_timeline}) s) l ON l.status = t.status),
p AS (SELECT ticket_id, string_agg(code, ' > ' ORDER BY rn) FILTER (before IS DISTINCT FROM code) AS path,
             max(restime) - min(restime) AS seconds FROM c GROUP BY ticket_id)
SELECT path, CAST(count(*) AS BIGINT) AS tickets, median(seconds) / 3600.0 AS median_hours FROM p GROUP BY path
