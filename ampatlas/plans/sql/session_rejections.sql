SELECT source_month, outcome, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS record_share
FROM record_outcomes GROUP BY source_month, outcome
