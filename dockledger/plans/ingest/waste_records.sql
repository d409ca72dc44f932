SELECT year, month_year, site_name, material_class, weight FROM records
