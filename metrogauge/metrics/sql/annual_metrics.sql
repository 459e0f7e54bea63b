SELECT *, 1 + change_real_wage / 100 AS wage_index, 1 + change_permit / 100 AS permit_index,
       nullif(wage_index / permit_index, 'nan') AS zoning_pressure
FROM $annual_wages JOIN $annual_permits USING (area, code, year)
