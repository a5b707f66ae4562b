-- Sale time as plain text, fractions cut off.
select ticket_id, strftime(sold_at, '%Y-%m-%d %H:%M:%S') as datetime from (select distinct * from tickets)
