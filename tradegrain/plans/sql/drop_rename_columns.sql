-- uses: latest_imports
SELECT * FROM latest_imports
