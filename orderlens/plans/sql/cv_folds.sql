SELECT fold, date, role FROM folds WHERE role IS NOT NULL
