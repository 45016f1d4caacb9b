-- Per symbol: exact total of its published ratios and its row count.
SELECT symbol,
       CASE WHEN bool_or(isnan(liquidity_ratio)) THEN CAST('NaN' AS DOUBLE)
            ELSE CAST(sum(CAST(liquidity_ratio AS DECIMAL(38,4))) FILTER (WHERE NOT isnan(liquidity_ratio)) AS DOUBLE) END AS total_ratio,
       count(*) AS n_rows
FROM liquidity_archive GROUP BY symbol
