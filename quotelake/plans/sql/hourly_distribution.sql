-- Box-plot statistics of price per asset and UTC hour.
WITH pts AS (SELECT asset_name, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, ts, price_usd, source_file, seq FROM quotes WHERE asset_name IS NOT NULL AND ts IS NOT NULL AND price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan'))),
st AS (SELECT asset_name, hour, count(*) AS n,
       quantile_cont(price_usd, 0.25) AS q1, quantile_cont(price_usd, 0.5) AS median, quantile_cont(price_usd, 0.75) AS q3
FROM pts GROUP BY asset_name, hour),
w AS (SELECT asset_name, hour,
        min(pts.price_usd) FILTER (WHERE pts.price_usd >= st.q1 - 1.5 * (st.q3 - st.q1)) AS lo,
        max(pts.price_usd) FILTER (WHERE pts.price_usd <= st.q3 + 1.5 * (st.q3 - st.q1)) AS hi
      FROM pts JOIN st USING (asset_name, hour) GROUP BY asset_name, hour)
SELECT asset_name, hour, n, q1, median, q3, least(q1, lo) AS whisker_low, greatest(q3, hi) AS whisker_high
FROM st JOIN w USING (asset_name, hour)
