-- uses: raw_tables, sales
SELECT employee_name, trx_cnt, count(*) OVER () AS employee_cnt, min(trx_cnt) OVER () AS min_trx_cnt,
    max(trx_cnt) OVER () AS max_trx_cnt, (avg(trx_cnt) OVER ())::DECIMAL(29, 9)::DECIMAL(20, 2) AS avg_trx_cnt,
    (stddev_pop(trx_cnt) OVER ())::DECIMAL(29, 9)::DECIMAL(20, 2) AS stddev_trx_cnt
FROM (SELECT employee_name, count(*) AS trx_cnt FROM clean WHERE source_name = 'offline' GROUP BY employee_name)
