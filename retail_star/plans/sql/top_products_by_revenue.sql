with t as (select distinct * from tickets), l as (select distinct * from ticket_lines),
p as (
  select l.product_id, cast(coalesce(sum(l.price * l.quantity), 0) as decimal(38,2)) as revenue,
         sum(l.quantity) as units, count(distinct l.ticket_id) as tickets
  from l where l.product_id is not null and exists (select 1 from t where t.ticket_id = l.ticket_id)
  group by l.product_id)
-- The hundred products with most revenue.
select row_number() over (order by revenue desc, product_id) as rank, product_id, revenue, units, tickets
from p order by revenue desc, product_id limit 100
