with t as (select distinct * from tickets), l as (select distinct * from ticket_lines),
per_ticket as (
  select t.ticket_id, t.customer_id, t.store_id, t.sold_at, count(l.line_id) as line_count,
         coalesce(sum(l.quantity), 0) as units,
         coalesce(sum(l.price * l.quantity), 0) as total_paid
  from t left join l on l.ticket_id = t.ticket_id
  group by t.ticket_id, t.customer_id, t.store_id, t.sold_at)
-- Basket-size histogram.
select line_count, count(*) as tickets, count(*) / sum(count(*)) over () as share
from per_ticket group by line_count
