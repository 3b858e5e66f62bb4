SELECT * EXCLUDE (kind) FROM cohort_cells WHERE kind = 'person'
