with t as (select distinct * from tickets), l as (select distinct * from ticket_lines),
per_ticket as (
  select t.ticket_id, t.customer_id, t.store_id, t.sold_at, count(l.line_id) as line_count,
         coalesce(sum(l.quantity), 0) as units,
         coalesce(sum(l.price * l.quantity), 0) as total_paid
  from t left join l on l.ticket_id = t.ticket_id
  group by t.ticket_id, t.customer_id, t.store_id, t.sold_at)
-- Sales, lines, customers and revenue per store and sale date.
select store_id, cast(sold_at as date) as sale_date, count(*) as tickets, sum(line_count) as lines,
       count(distinct customer_id) as customers, cast(sum(total_paid) as decimal(38,2)) as revenue
from per_ticket group by all
