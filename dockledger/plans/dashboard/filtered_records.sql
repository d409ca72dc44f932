SELECT year, month_year, site_name, material_class, weight
FROM records
WHERE site_name = 'Quillmarrow Medical Center' AND material_class = 'Biohazard'
