with runs as (select crawl_id, started_at, max_pages, null::varchar as category, 0 as category_rank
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
fields as (select kept.crawl_id, kept.category, page, pos,
  case json_type(e, '$.data.id')
      when 'VARCHAR' then json_extract_string(e, '$.data.id')
      when 'UBIGINT' then json_extract_string(e, '$.data.id')
      when 'BIGINT' then json_extract_string(e, '$.data.id')
      when 'NULL' then null
      when 'DOUBLE' then case when json_extract(e, '$.data.id')::double = floor(json_extract(e, '$.data.id')::double)
                              then cast(json_extract(e, '$.data.id')::double as hugeint)::varchar
                              else null end
      else null end as storeId,
  case json_type(e, '$.data.title') when 'VARCHAR' then json_extract_string(e, '$.data.title') when 'NULL' then null
      else json_extract(e, '$.data.title')::varchar end as storeName,
  case when json_type(e, '$.data.lat') in ('UBIGINT', 'BIGINT', 'DOUBLE') then json_extract(e, '$.data.lat')::double
      when json_type(e, '$.data.lat') = 'VARCHAR' and regexp_matches(json_extract_string(e, '$.data.lat'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
      then trim(json_extract_string(e, '$.data.lat'))::double end as lat,
  case when json_type(e, '$.data.long') in ('UBIGINT', 'BIGINT', 'DOUBLE') then json_extract(e, '$.data.long')::double
      when json_type(e, '$.data.long') = 'VARCHAR' and regexp_matches(json_extract_string(e, '$.data.long'), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
      then trim(json_extract_string(e, '$.data.long'))::double end as lon,
  case json_type(e, '$.data.vendor_type') when 'VARCHAR' then json_extract_string(e, '$.data.vendor_type') when 'NULL' then null
      else json_extract(e, '$.data.vendor_type')::varchar end as vendor_type,
  r.started_at
  from kept join runs r on r.crawl_id = kept.crawl_id),
dims as (select * exclude (rn) from (
  select *, row_number() over (partition by crawl_id, storeId order by page, pos) as rn from fields) where rn = 1)
-- The store dimension of every store run.
select crawl_id, storeId, storeName, lat, lon, vendor_type from dims
