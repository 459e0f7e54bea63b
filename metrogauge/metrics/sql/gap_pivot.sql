PIVOT (SELECT area || ', ' || code AS label, 'y' || year AS year, structural_gap FROM $cumulative_metrics)
ON year IN (y2015, y2016, y2017, y2018, y2019, y2020, y2021, y2022, y2023, y2024)
USING max(structural_gap)
