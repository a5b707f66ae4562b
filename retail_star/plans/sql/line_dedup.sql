-- Each sale line once.
select distinct line_id, ticket_id, product_id, quantity, price, landed_at from ticket_lines
