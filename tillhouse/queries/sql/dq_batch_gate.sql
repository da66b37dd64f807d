-- uses: raw_tables, sales
WITH counted AS (
    SELECT batch_id, count(*) AS checked_rows,
        count(*) FILTER (copy_no > 1) AS repeated_signature,
        count(*) FILTER (transaction_id = 'n.a.') AS missing_transaction_id,
        count(*) FILTER (abs(
            coalesce(total_sales, 0) + coalesce(discount_applied, 0)
                - coalesce(quantity * unit_price::DECIMAL(24, 2), 0)
        ) > 0.01) AS amount_formula,
        count(*) FILTER (promotion_end_dt < promotion_start_dt) AS promotion_window
    FROM (SELECT * FROM sale_rows UNION ALL BY NAME SELECT * FROM clean WHERE row_sig IS NULL)
    GROUP BY batch_id
),
graded AS (
    SELECT batch_id, check_name,
        CASE check_name WHEN 'repeated_signature' THEN 'CRITICAL' WHEN 'promotion_window' THEN 'MEDIUM' ELSE 'HIGH' END
            AS severity,
        checked_rows, failed_rows,
        CASE WHEN failed_rows = 0 THEN 'PASS' WHEN 20 * failed_rows <= checked_rows THEN 'WARN'
            ELSE 'FAIL' END AS status
    FROM counted UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (batch_id, checked_rows))))
)
SELECT *, if(bool_or(severity = 'CRITICAL' AND status = 'FAIL') OVER (PARTITION BY batch_id), 'NO_GO', 'GO') AS decision
FROM graded
