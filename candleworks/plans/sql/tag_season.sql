-- Meteorological season of every date of the date dimension.
SELECT dim_date.date_id,
       CAST(CASE WHEN month(d) IN (12, 1, 2) THEN 1 WHEN month(d) IN (3, 4, 5) THEN 2
                 WHEN month(d) IN (6, 7, 8) THEN 3 ELSE 4 END AS BIGINT) AS season_id,
       season_name
FROM dim_date LEFT JOIN dim_season
  ON dim_season.season_id = CASE WHEN month(d) IN (12, 1, 2) THEN 1 WHEN month(d) IN (3, 4, 5) THEN 2
                                 WHEN month(d) IN (6, 7, 8) THEN 3 ELSE 4 END
