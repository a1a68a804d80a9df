WITH @CLEAN@
SELECT unit_id, f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, visit, conversion FROM clean WHERE treatment = 1
