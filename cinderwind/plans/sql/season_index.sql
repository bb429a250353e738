SELECT record_id, season, season_idx
FROM featured_reports
JOIN (
    SELECT season, (row_number() OVER (ORDER BY count(*) DESC, season) - 1)::DOUBLE AS season_idx
    FROM featured_reports
    GROUP BY season
) USING (season)
