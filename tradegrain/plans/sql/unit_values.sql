-- uses: latest_reports
SELECT *, primary_value / net_wgt AS unit_value FROM latest_reports WHERE net_wgt IS NOT NULL
