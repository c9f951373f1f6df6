-- Batches none of whose calls returned, with their last attempt's error and items.
SELECT batch_id, COUNT(*) AS attempts,
       arg_max(error, attempt) AS last_error, arg_max(responded_at, attempt) AS last_responded_at,
       arg_max(item_ids, attempt) AS item_ids
FROM model_replies GROUP BY batch_id
HAVING COUNT(*) FILTER (WHERE error IS NULL) = 0
