SELECT * FROM (VALUES
    ('vegetable', ['06', '07', '08', '09', '10', '11']),
    ('mineral', ['25', '26', '27']),
    ('plastic_rubber', ['39', '40']),
    ('stone_ceramic_glass', ['68', '69', '70'])
) t(product_group, chapters)
