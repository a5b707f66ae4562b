-- Distinct headers with no line rows.
select distinct ticket_id, store_id, sold_at, landed_at from tickets t
where not exists (select 1 from ticket_lines l where l.ticket_id = t.ticket_id)
