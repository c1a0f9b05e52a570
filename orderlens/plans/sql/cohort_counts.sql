SELECT cohort_month, cohort_index, customers FROM cohorts
