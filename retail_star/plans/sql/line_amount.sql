-- Every distinct line with price x quantity.
select line_id, ticket_id, product_id, quantity, price, cast(price * quantity as decimal(29,2)) as lineAmount
from (select distinct * from ticket_lines)
