with t as (select distinct * from tickets where store_id is not null and customer_id is not null),
pairs as (select store_id, customer_id, count(*) as visits, min(sold_at) as first_purchase, max(sold_at) as last_purchase
  from t group by all)
-- Returning customers per store: visits, mean gap and days since the last sale.
select store_id, customer_id, visits, first_purchase, last_purchase,
  datediff('microsecond', first_purchase, last_purchase) / 86400000000.0 / (visits - 1) as avg_gap_days,
  datediff('microsecond', last_purchase, (select max(sold_at) from t)) / 86400000000.0 as days_since_last
from pairs where visits >= 2
