-- What each company code has posted in each currency per quarter, with the share of lines that lack a cost centre.
CREATE OR REPLACE TEMP VIEW {target_schema}_currency_positions AS
SELECT rbukrs, rhcur, date_trunc('QUARTER', budat) AS quarter, SUM(hsl) AS position,
       COUNT_IF(COALESCE(rcntr, '') = '') / COUNT(*) AS without_cost_centre
FROM {target_schema}_jrnl_line
GROUP BY rbukrs, rhcur, date_trunc('QUARTER', budat)
