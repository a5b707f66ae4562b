-- Each sale header once.
select distinct ticket_id, customer_id, store_id, sold_at, landed_at from tickets
