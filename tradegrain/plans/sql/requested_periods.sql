SELECT range::VARCHAR AS period FROM range(1996, 2025)
