with t as (select distinct * from tickets), l as (select distinct * from ticket_lines)
-- Lines with a header, carrying the header's customer and time.
select l.line_id as ticketItemId, l.ticket_id as ticketId, t.customer_id as customerId, t.sold_at as datetime,
       l.product_id as productId, l.quantity, l.price, cast(l.price * l.quantity as decimal(29,2)) as lineAmount
from l join t on l.ticket_id = t.ticket_id
