with t as (select distinct * from tickets), l as (select distinct * from ticket_lines)
-- Each header with its distinct line count and total; zero without lines.
select t.ticket_id, t.customer_id, t.store_id, t.sold_at,
       count(l.line_id) as numProducts, cast(coalesce(sum(l.price * l.quantity), 0) as decimal(38,2)) as total_paid
from t left join l on l.ticket_id = t.ticket_id
group by t.ticket_id, t.customer_id, t.store_id, t.sold_at
