-- Where every feed of every run stops reading.
select * from (with runs as (select crawl_id, started_at, max_pages, null::varchar as category, 0 as category_rank
  from crawl_runs where feed = 'stores'),
resp as (
  select distinct f.fetch_id, f.crawl_id, r.category, r.category_rank, f.page, f.status, f.body
  from store_feed f join runs r on r.crawl_id = f.crawl_id
  where f.page >= 0 and f.page < r.max_pages),
parsed as (select *, coalesce(json_valid(body), false) and not regexp_matches(coalesce(body, ''), '(^|[\[:,])\s*[+-]?(NaN|Infinity)\s*([\]},]|$)') as is_json from resp),
counted as (select *, case when is_json and json_type(body, '$.data.finalResult') = 'ARRAY' then json_array_length(body, '$.data.finalResult') end as n
  from parsed),
pages as (select *, case when status is null or status <> 200 then 'status' when not is_json then 'not_json'
                 when n is null then 'no_list' when n = 0 then 'empty' end as reason from counted),
positions as (select crawl_id, category, category_rank, page, body, unnest(range(n::bigint)) as pos from pages where reason is null),
elements as (select crawl_id, category, category_rank, page, pos::int as pos,
                    json_extract(body, '$.data.finalResult[' || pos || ']') as e from positions),
flagged as (select *, json_type(e) <> 'OBJECT' or coalesce(json_type(e, '$.data') <> 'OBJECT', false) as malformed from elements),
budget as (select crawl_id, category, unnest(range(max_pages::bigint)) as p from runs),
missing as (select crawl_id, category, min(p) as page from budget b
  where not exists (select 1 from resp x where x.crawl_id = b.crawl_id and x.category is not distinct from b.category
                    and x.page = b.p)
  group by all),
candidates as (
  select crawl_id, category, page, 0 as pos, 'missing' as reason from missing
  union all select crawl_id, category, page, 0, reason from pages where reason is not null
  union all select crawl_id, category, page, pos, 'malformed' from flagged where malformed),
stops as (select crawl_id, category, page as stop_page, pos as stop_pos, reason from (
  select *, row_number() over (partition by crawl_id, category order by page, pos) as rn from candidates) where rn = 1),
kept as (select f.* from flagged f left join stops s on s.crawl_id = f.crawl_id and s.category is not distinct from f.category
  where s.stop_page is null or f.page < s.stop_page or (f.page = s.stop_page and f.pos < s.stop_pos)),
kept_counts as (select crawl_id, category, count(distinct page)::int as kept_pages, count(*) as kept_elements
  from kept group by all)
select r.crawl_id, r.category, s.stop_page::int as stop_page, case when s.reason = 'malformed' then s.stop_pos::int end as stop_pos,
  s.reason, coalesce(k.kept_pages, 0)::int as kept_pages, coalesce(k.kept_elements, 0)::bigint as kept_elements
from runs r left join stops s on s.crawl_id = r.crawl_id and s.category is not distinct from r.category
left join kept_counts k on k.crawl_id = r.crawl_id and k.category is not distinct from r.category)
union all
select * from (with listed as (select crawl_id, started_at, max_pages, unnest(categories) as category,
         generate_subscripts(categories, 1) as position from crawl_runs where feed = 'products'),
runs as (select crawl_id, started_at, max_pages, category, min(position)::int as category_rank from listed group by all),
resp as (
  select distinct f.fetch_id, f.crawl_id, f.category, r.category_rank, f.page, f.status, f.body
  from product_feed f join runs r on r.crawl_id = f.crawl_id and r.category = f.category
  where f.page >= 0 and f.page < r.max_pages),
parsed as (select *, coalesce(json_valid(body), false) and not regexp_matches(coalesce(body, ''), '(^|[\[:,])\s*[+-]?(NaN|Infinity)\s*([\]},]|$)') as is_json from resp),
counted as (select *, case when is_json and json_type(body, '$.items') = 'ARRAY' then json_array_length(body, '$.items') end as n
  from parsed),
pages as (select *, case when status is null or status <> 200 then 'status' when not is_json then 'not_json'
                 when n is null then 'no_list' when n = 0 then 'empty' end as reason from counted),
positions as (select crawl_id, category, category_rank, page, body, unnest(range(n::bigint)) as pos from pages where reason is null),
elements as (select crawl_id, category, category_rank, page, pos::int as pos,
                    json_extract(body, '$.items[' || pos || ']') as e from positions),
flagged as (select *, json_type(e) <> 'OBJECT' as malformed from elements),
budget as (select crawl_id, category, unnest(range(max_pages::bigint)) as p from runs),
missing as (select crawl_id, category, min(p) as page from budget b
  where not exists (select 1 from resp x where x.crawl_id = b.crawl_id and x.category is not distinct from b.category
                    and x.page = b.p)
  group by all),
candidates as (
  select crawl_id, category, page, 0 as pos, 'missing' as reason from missing
  union all select crawl_id, category, page, 0, reason from pages where reason is not null
  union all select crawl_id, category, page, pos, 'malformed' from flagged where malformed),
stops as (select crawl_id, category, page as stop_page, pos as stop_pos, reason from (
  select *, row_number() over (partition by crawl_id, category order by page, pos) as rn from candidates) where rn = 1),
kept as (select f.* from flagged f left join stops s on s.crawl_id = f.crawl_id and s.category is not distinct from f.category
  where s.stop_page is null or f.page < s.stop_page or (f.page = s.stop_page and f.pos < s.stop_pos)),
kept_counts as (select crawl_id, category, count(distinct page)::int as kept_pages, count(*) as kept_elements
  from kept group by all)
select r.crawl_id, r.category, s.stop_page::int as stop_page, case when s.reason = 'malformed' then s.stop_pos::int end as stop_pos,
  s.reason, coalesce(k.kept_pages, 0)::int as kept_pages, coalesce(k.kept_elements, 0)::bigint as kept_elements
from runs r left join stops s on s.crawl_id = r.crawl_id and s.category is not distinct from r.category
left join kept_counts k on k.crawl_id = r.crawl_id and k.category is not distinct from r.category)
