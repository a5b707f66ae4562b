with t as (select distinct * from tickets), l as (select distinct * from ticket_lines),
rows_ as (
  select 'tickets' as table_name, sold_at, landed_at from t
  union all
  select 'ticket_lines', t.sold_at, l.landed_at from l join t on l.ticket_id = t.ticket_id)
-- Rows per sale date and table, rows more than a day late, largest delay in hours.
select cast(sold_at as date) as sale_date, table_name, count(*) as total_rows,
       count(*) filter (where datediff('microsecond', sold_at, landed_at) > 86400000000) as late_rows,
       max(datediff('microsecond', sold_at, landed_at) / 3.6e9) as max_delay_hours
from rows_ group by all
