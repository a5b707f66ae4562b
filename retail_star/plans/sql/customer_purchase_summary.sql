with t as (select distinct * from tickets), l as (select distinct * from ticket_lines),
per_ticket as (
  select t.ticket_id, t.customer_id, t.store_id, t.sold_at, count(l.line_id) as line_count,
         coalesce(sum(l.quantity), 0) as units,
         coalesce(sum(l.price * l.quantity), 0) as total_paid
  from t left join l on l.ticket_id = t.ticket_id
  group by t.ticket_id, t.customer_id, t.store_id, t.sold_at)
-- Purchases per known customer.
select customer_id, count(*) as tickets, cast(sum(total_paid) as decimal(38,2)) as revenue,
       count(distinct store_id) as stores, min(sold_at) as first_purchase, max(sold_at) as last_purchase
from per_ticket where customer_id is not null group by customer_id
