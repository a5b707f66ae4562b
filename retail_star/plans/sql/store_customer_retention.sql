with t as (select distinct * from tickets where store_id is not null and customer_id is not null),
pairs as (select store_id, customer_id, count(*) as n from t group by all)
-- Customers per store and how many came back.
select store_id, count(*) as customers, count(*) filter (where n >= 2) as repeat_customers,
       (count(*) filter (where n >= 2)) / count(*) as repeat_share
from pairs group by store_id
