SELECT * FROM placebo_codes WHERE level = '4' AND parent_code IN ('06', '07', '08', '09', '10', '11')
