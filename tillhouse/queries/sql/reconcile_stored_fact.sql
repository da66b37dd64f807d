WITH compared AS (
    SELECT row_sig, coalesce(min(line.transaction_id), min(transaction_src_id)) AS transaction_id,
        coalesce(min(transaction_dt::DATE), min(fact.transaction_date)) AS transaction_date,
        count(fact.row_sig) AS fact_rows, coalesce(min(line.total_sales), 0)::DECIMAL(10, 2) AS nf_sales,
        coalesce(sum(fact.total_sales), 0)::DECIMAL(20, 2) AS fact_sales,
        count(fact.row_sig) = 0 AS missing_in_fact, count(line.row_sig) = 0 AS missing_in_nf,
        count(fact.row_sig) > 1 AS repeated,
        bool_or(
            line.transaction_id <> transaction_src_id OR transaction_dt::DATE <> fact.transaction_date
            OR line.quantity <> fact.quantity OR line.unit_price <> fact.unit_price
            OR line.discount_applied <> fact.discount_applied OR line.total_sales <> fact.total_sales
        ) AS changed,
        bool_or(
            abs(fact.total_sales - fact.quantity::DECIMAL(20, 0) * fact.unit_price + fact.discount_applied) > 0.01
        ) AS formula
    FROM prior_transactions AS line FULL JOIN prior_fact AS fact USING (row_sig) GROUP BY 1
)
SELECT row_sig, finding, transaction_id, transaction_date, fact_rows, nf_sales, fact_sales
FROM compared UNPIVOT (applies FOR finding IN (missing_in_fact, missing_in_nf, repeated, changed, formula))
WHERE applies
