-- uses: latest_imports, dated_coverage
WITH laws AS (
    SELECT reporter_iso AS importer_iso, min(listed_year) AS start_year, list_distinct(list(code)) AS products,
           list_distinct(list(left(code, 2))) AS chapters
    FROM dated_coverage WHERE data_set = 'regulated' GROUP BY ALL
),
spans AS (
    SELECT *, if(year < start_year, primary_value, 0) AS earlier, if(year >= start_year, primary_value, 0) AS later,
           NOT list_contains(products, cmd_code) AS unlisted
    FROM latest_imports JOIN laws USING (importer_iso)
    WHERE list_contains(chapters, left(cmd_code, 2)) AND year BETWEEN start_year - 3 AND start_year + 2
)
SELECT importer_iso, exporter_iso, start_year, sum(earlier) AS value_before, sum(later) AS value_after,
       sum(if(unlisted, earlier, 0)) / nullif(sum(earlier), 0) AS unlisted_share_before,
       sum(if(unlisted, later, 0)) / nullif(sum(later), 0) AS unlisted_share_after
FROM spans GROUP BY ALL
