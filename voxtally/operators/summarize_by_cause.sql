-- Each stored root cause with its catalogue summary, or the default.
SELECT c.root_cause, COALESCE(
  (SELECT k.summary FROM cause_catalog k WHERE k.root_cause = c.root_cause ORDER BY k.cause_no LIMIT 1),
  'General feedback.') AS summary
FROM (SELECT DISTINCT root_cause FROM feedback_tags) c
