-- One row per credit check of a new-loan task; a task with no known check has one row without a grade.
SELECT receipt_no, grade
FROM applications
LEFT JOIN credit_info USING (request_id)
WHERE task_type = '01'
