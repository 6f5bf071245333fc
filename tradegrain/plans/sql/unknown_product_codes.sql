SELECT classification_code, cmd_code, count(*) AS row_count, count(DISTINCT reporter_iso) AS reporters,
       CASE WHEN cmd_code IN (SELECT code FROM hs_classification) THEN 'other_revision'
            WHEN length(cmd_code) = 5 AND '0' || cmd_code IN (SELECT code FROM hs_classification) THEN 'lost_zero'
            ELSE 'unknown' END AS reason
FROM trade_reports ANTI JOIN hs_classification ON classification = classification_code AND code = cmd_code
WHERE classification_code IS NOT NULL AND cmd_code IS NOT NULL
GROUP BY classification_code, cmd_code
