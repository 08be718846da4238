SELECT season FROM first_match_rows GROUP BY season
ORDER BY season DESC NULLS FIRST
