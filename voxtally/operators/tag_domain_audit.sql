-- Stored labels outside their domains, exact match.
SELECT review_id, field, value FROM (
  SELECT review_id, 'sentiment' AS field, sentiment AS value FROM feedback_tags
  UNION ALL SELECT review_id, 'root_cause', root_cause FROM feedback_tags
  UNION ALL SELECT review_id, 'urgency', urgency FROM feedback_tags)
WHERE NOT COALESCE(
  (field = 'sentiment' AND value IN ('positive', 'neutral', 'negative'))
  OR (field = 'root_cause' AND value IN ('billing', 'reliability', 'performance', 'ui_ux', 'integration',
      'support_responsiveness', 'onboarding', 'feature_request', 'feature_praise', 'other'))
  OR (field = 'urgency' AND value IN ('low', 'medium', 'high')), FALSE)
