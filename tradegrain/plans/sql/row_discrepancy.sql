-- uses: mirror_gaps
SELECT * EXCLUDE (gap), if(isfinite(gap), gap, NULL) AS discrepancies_index FROM mirror_gaps
