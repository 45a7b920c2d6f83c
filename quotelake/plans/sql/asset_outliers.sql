-- Quotes beyond their asset's box-plot fences.
WITH pts AS (SELECT asset_name, ts, price_usd, source_file, seq FROM quotes WHERE asset_name IS NOT NULL AND price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan'))),
st AS (SELECT asset_name, count(*) AS n,
       quantile_cont(price_usd, 0.25) AS q1, quantile_cont(price_usd, 0.5) AS median, quantile_cont(price_usd, 0.75) AS q3
FROM pts GROUP BY asset_name)
SELECT asset_name, pts.ts, pts.price_usd, pts.source_file, pts.seq FROM pts JOIN st USING (asset_name)
WHERE pts.price_usd < st.q1 - 1.5 * (st.q3 - st.q1) OR pts.price_usd > st.q3 + 1.5 * (st.q3 - st.q1)
