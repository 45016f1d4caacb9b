-- First five all-time leader rows formatted as dashboard cards.
WITH top AS (
  SELECT symbol, price_usd, market_cap_usd,
         row_number() OVER (ORDER BY market_cap_usd DESC NULLS LAST, CAST(strptime(report_date, '%Y-%m-%d') AS DATE), coin_id, symbol, price_usd) AS position
  FROM leaders_archive)
SELECT CAST(position AS INTEGER) AS position, upper(symbol) AS label,
       CASE WHEN price_usd IS NULL OR isnan(price_usd) THEN NULL ELSE '$' || format('{:,.2f}', price_usd) END AS value,
       CASE WHEN market_cap_usd IS NULL OR isnan(market_cap_usd) THEN NULL ELSE 'Cap: $' || format('{:,.0f}', market_cap_usd) END AS delta
FROM top WHERE position <= 5
