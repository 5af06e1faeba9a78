-- Quote volume over base volume of each intraday fact row, rounded half away from zero to 8 decimals
-- in exact integer arithmetic; NULL at zero volume.
WITH u AS (
  SELECT ohlcv_id,
         CAST(abs(quote_asset_volume) * 100000000 AS HUGEINT) AS q,
         CAST(abs(volume) * 100000000 AS HUGEINT) AS v,
         CASE WHEN (quote_asset_volume < 0) <> (volume < 0) THEN -1 ELSE 1 END AS sign
  FROM fact_ohlcv
)
SELECT ohlcv_id,
       CASE WHEN v = 0 THEN NULL
            ELSE CAST(sign * CAST((2 * q * 100000000 + v) // (2 * v) AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(24,8)) END AS vwap
FROM u
