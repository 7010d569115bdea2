-- Distinct held-out predictions with labels as doubles.
SELECT DISTINCT model_id, srch_id, prop_id, prediction::DOUBLE AS prediction, label::DOUBLE AS label
FROM model_scores
