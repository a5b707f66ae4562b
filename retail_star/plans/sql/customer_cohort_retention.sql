with t as (select distinct * from tickets where customer_id is not null),
active as (select distinct customer_id, cast(date_trunc('week', sold_at) as date) as week from t),
first_week as (select customer_id, min(week) as cohort_week from active group by customer_id),
counts as (select f.cohort_week, (datediff('day', f.cohort_week, a.week) // 7)::int as week_offset, count(*) as customers
  from active a join first_week f using (customer_id) group by all)
-- Customers active in each week after their first, per first-sale week.
select cohort_week, week_offset, customers,
  max(customers) filter (where week_offset = 0) over (partition by cohort_week) as cohort_size,
  customers / (max(customers) filter (where week_offset = 0) over (partition by cohort_week)) as retention
from counts
