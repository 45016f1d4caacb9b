-- One date-ordered series of published current prices per symbol.
SELECT symbol,
       list({'report_date': CAST(strptime(report_date, '%Y-%m-%d') AS DATE), 'current_price': current_price}
            ORDER BY CAST(strptime(report_date, '%Y-%m-%d') AS DATE), current_price NULLS FIRST) AS points
FROM trends_archive GROUP BY symbol
