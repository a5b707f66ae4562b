with t as (select distinct * from tickets), l as (select distinct * from ticket_lines),
b as (select distinct l.ticket_id, l.product_id from l join t on t.ticket_id = l.ticket_id where l.product_id is not null),
s as (select product_id, count(*) as n from b group by product_id),
pairs as (
  select x.product_id as product_a, y.product_id as product_b, count(*) as tickets
  from b x join b y on x.ticket_id = y.ticket_id and x.product_id < y.product_id
  group by all having count(*) >= 50)
-- Product pairs bought together in at least fifty sales.
select p.product_a, p.product_b, p.tickets, sa.n as tickets_a, sb.n as tickets_b, p.tickets / sa.n as confidence
from pairs p join s sa on sa.product_id = p.product_a join s sb on sb.product_id = p.product_b
