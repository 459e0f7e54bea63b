WITH months AS (SELECT code, year, month, total_permits FROM $monthly_permits WHERE total_permits IS NOT NULL),
judged AS (
    SELECT m.*, median(n.total_permits::DOUBLE) AS neighbour_median, mad(n.total_permits::DOUBLE) AS neighbour_mad
    FROM months m JOIN months n
      ON n.code = m.code AND abs((n.year - m.year) * 12 + n.month - m.month) BETWEEN 1 AND 6
    GROUP BY ALL HAVING count(*) >= 6
)
SELECT *, (total_permits - neighbour_median) / greatest(neighbour_mad, 1) AS score FROM judged WHERE abs(score) > 6
