-- Gapless line numbers in ticket order.
select line_id, ticket_id, row_number() over (order by ticket_id, line_id) as ticketItemId
from (select distinct * from ticket_lines)
