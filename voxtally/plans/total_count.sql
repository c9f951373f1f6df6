-- Rows of the feedback table, tagged or not.
SELECT COUNT(*) AS total_rows FROM feedback
