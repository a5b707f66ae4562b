-- Distinct lines whose ticket never arrived.
select distinct line_id, ticket_id, product_id, quantity, price, landed_at from ticket_lines l
where not exists (select 1 from tickets t where t.ticket_id = l.ticket_id)
