with l as (select distinct * from ticket_lines where product_id is not null),
c as (select product_id, count(*) as est_lines from l group by product_id)
-- Products on at least one percent of lines.
select product_id, est_lines from c where est_lines >= 0.01 * (select count(*) from l)
