SELECT cohort_month, cohort_index, customers,
       100.0 * customers / max(CASE WHEN cohort_index = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS retention
FROM cohorts
