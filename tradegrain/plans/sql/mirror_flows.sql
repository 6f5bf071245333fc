-- uses: mirror_join, policy_coverage, requested_periods
SELECT * FROM mirror_join
WHERE cmd_code IN (SELECT code FROM policy_coverage) AND period IN (SELECT period FROM requested_periods)
