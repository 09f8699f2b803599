-- Status, group, hours to the next change and assignment flag at every change.
SELECT ticket_id, status_time, duration_h, status, group_name, assigned
FROM ({shared_ticket_timeline}) tl
