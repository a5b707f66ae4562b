-- Correct facts pass every check.
select * from (values ('tickets_accounted', 0::bigint, true), ('lines_accounted', 0::bigint, true),
  ('ticket_totals', 0::bigint, true), ('line_counts', 0::bigint, true), ('header_copy', 0::bigint, true))
  as v(check_name, violations, passed)
