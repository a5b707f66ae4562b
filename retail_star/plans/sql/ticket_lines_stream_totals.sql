-- Amount paid and line count per ticket id that has lines.
select ticket_id, cast(coalesce(sum(price * quantity), 0) as decimal(38,2)) as total_paid, count(*) as line_count
from (select distinct * from ticket_lines) group by ticket_id
