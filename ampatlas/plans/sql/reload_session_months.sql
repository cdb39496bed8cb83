WITH records AS (
    SELECT source_month, NULL::BIGINT AS id_session, connector_id, start_date_time, end_date_time,
           energia_total_periodo, true AS delivered
    FROM load_session_files
    UNION ALL BY NAME
    SELECT *, false AS delivered FROM charge_sessions ANTI JOIN load_session_files USING (source_month)
), history AS (
    SELECT source_month, count(*) AS n FROM charge_sessions GROUP BY source_month
)
SELECT source_month, CASE WHEN NOT delivered THEN 'kept' WHEN n > 0 THEN 'replaced' ELSE 'added' END AS outcome,
       coalesce(n, 0) AS records_before, count(*) AS records_after,
       count(DISTINCT (start_date_time, coalesce('number ' || id_session, 'connector ' || connector_id))) FILTER (
           epoch_us(end_date_time) - epoch_us(start_date_time) BETWEEN 120e6 AND 172800e6
           AND energia_total_periodo > 0) AS kept_sessions,
       sum(energia_total_periodo)::DOUBLE AS metered_kwh
FROM records LEFT JOIN history USING (source_month) GROUP BY source_month, delivered, n
