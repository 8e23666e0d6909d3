-- Posted amount and number of postings per profit centre, through each posting's cost centre.
CREATE OR REPLACE TEMP VIEW {target_schema}_profit_centre_postings AS
SELECT c.prctr, CAST(SUM(j.hsl) AS DECIMAL(38,2)) AS total_amount, COUNT(*) AS postings
FROM {target_schema}_jrnl_line j
JOIN {target_schema}_ccms c
  ON c.kostl = j.rcntr AND j.budat BETWEEN c.datab AND c.datbi
WHERE c.prctr IS NOT NULL
GROUP BY c.prctr
