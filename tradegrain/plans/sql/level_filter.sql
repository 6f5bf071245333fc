SELECT * FROM hs_classification WHERE level = '6'
