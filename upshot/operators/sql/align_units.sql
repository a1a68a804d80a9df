WITH @CLEAN@, @ALIGNED@
SELECT unit_id, model, score, test_id, treatment, visit, conversion FROM aligned
