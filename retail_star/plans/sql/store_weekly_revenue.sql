with t as (select distinct * from tickets), l as (select distinct * from ticket_lines),
per_ticket as (
  select t.ticket_id, t.store_id, t.sold_at, coalesce(sum(l.price * l.quantity), 0) as total_paid
  from t left join l on l.ticket_id = t.ticket_id group by all),
weekly as (
  select store_id, cast(date_trunc('week', sold_at) as date) as week_start, count(*) as tickets,
         cast(sum(total_paid) as decimal(38,2)) as revenue
  from per_ticket group by all)
-- Weekly sales and revenue per store with the change against the preceding week.
select w.store_id, w.week_start, w.tickets, w.revenue, p.revenue as previous_revenue,
       cast(w.revenue - p.revenue as decimal(38,2)) as change
from weekly w left join weekly p on p.store_id is not distinct from w.store_id and p.week_start = w.week_start - 7
