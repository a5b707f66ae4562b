with listed as (select crawl_id, started_at, max_pages, unnest(categories) as category,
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
fields as (select kept.crawl_id, kept.category, kept.category_rank, page, pos,
  case json_type(e, '$.id')
      when 'VARCHAR' then json_extract_string(e, '$.id')
      when 'UBIGINT' then json_extract_string(e, '$.id')
      when 'BIGINT' then json_extract_string(e, '$.id')
      when 'NULL' then null
      when 'DOUBLE' then case when json_extract(e, '$.id')::double = floor(json_extract(e, '$.id')::double)
                              then cast(json_extract(e, '$.id')::double as hugeint)::varchar
                              else null end
      else null end as productId,
  case json_type(e, '$.title') when 'VARCHAR' then json_extract_string(e, '$.title') when 'NULL' then null
      else json_extract(e, '$.title')::varchar end as name,
  case when json_type(e, '$.price') is null or json_type(e, '$.price') = 'NULL' then null
      when json_type(e, '$.price') in ('UBIGINT', 'BIGINT', 'DOUBLE')
      then coalesce(try_cast(json_extract(e, '$.price')::varchar as decimal(18,2)), 0)
      when json_type(e, '$.price') = 'VARCHAR' and regexp_matches(json_extract_string(e, '$.price'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
      then coalesce(try_cast(trim(json_extract_string(e, '$.price')) as decimal(18,2)), 0)
      else 0::decimal(18,2) end as price,
  coalesce(json_type(e, '$.price') <> 'NULL', false) as has_price,
  r.started_at
  from kept join runs r on r.crawl_id = kept.crawl_id and r.category = kept.category),
lines as (select distinct * from ticket_lines), headers as (select distinct * from tickets),
sold as (select l.*, h.sold_at from lines l join headers h using (ticket_id)),
last as (select * from (select *, row_number() over (partition by productId
  order by started_at desc, crawl_id desc, category_rank, page, pos) as rn from fields where productId is not null) where rn = 1),
dropped as (select l.productId, l.name, l.category, l.crawl_id as last_crawl_id, l.started_at as last_listed_at,
  min(f.started_at) as dropped_at
  from last l join (select distinct category, crawl_id, started_at from fields) f
    on f.category = l.category and (f.started_at, f.crawl_id) > (l.started_at, l.crawl_id)
  group by all)
select d.*, count(*) as lines, sum(s.quantity)::bigint as units, max(s.sold_at) as last_sold_at
from dropped d join sold s on s.product_id = d.productId and s.quantity > 0 and s.sold_at >= d.dropped_at
group by all
