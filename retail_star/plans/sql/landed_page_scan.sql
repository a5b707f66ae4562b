-- Every distinct landed response, classified.
select 'stores' as feed, fetch_id, crawl_id, null::varchar as category, page, status, fetched_at, is_json,
  list_length::int as list_length,
  (status is null or status <> 200 or not is_json or list_length is null or list_length = 0) as failed
from (select *, case when is_json and json_type(body, '$.data.finalResult') = 'ARRAY' then json_array_length(body, '$.data.finalResult') end as list_length
  from (select *, coalesce(json_valid(body), false) and not regexp_matches(coalesce(body, ''), '(^|[\[:,])\s*[+-]?(NaN|Infinity)\s*([\]},]|$)') as is_json from (select distinct * from store_feed)))
union all
select 'products' as feed, fetch_id, crawl_id, category as category, page, status, fetched_at, is_json,
  list_length::int as list_length,
  (status is null or status <> 200 or not is_json or list_length is null or list_length = 0) as failed
from (select *, case when is_json and json_type(body, '$.items') = 'ARRAY' then json_array_length(body, '$.items') end as list_length
  from (select *, coalesce(json_valid(body), false) and not regexp_matches(coalesce(body, ''), '(^|[\[:,])\s*[+-]?(NaN|Infinity)\s*([\]},]|$)') as is_json from (select distinct * from product_feed)))
