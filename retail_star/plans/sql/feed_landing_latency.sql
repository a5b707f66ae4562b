with landed as (
  select crawl_id, fetched_at from (select distinct * from store_feed)
  union all
  select crawl_id, fetched_at from (select distinct * from product_feed)),
per_run as (
  select c.crawl_id, count(*) as pages, min(l.fetched_at) as first_fetched_at, max(l.fetched_at) as last_fetched_at,
         count(*) filter (where datediff('microsecond', c.started_at, l.fetched_at) > 86400000000) as late_pages
  from landed l join crawl_runs c on c.crawl_id = l.crawl_id group by c.crawl_id)
-- Landing counts, span and late landings per crawl run.
select c.crawl_id, c.feed, coalesce(p.pages, 0) as pages, p.first_fetched_at, p.last_fetched_at,
       datediff('microsecond', c.started_at, p.last_fetched_at) / 3.6e9 as span_hours,
       coalesce(p.late_pages, 0) as late_pages
from crawl_runs c left join per_run p on p.crawl_id = c.crawl_id
