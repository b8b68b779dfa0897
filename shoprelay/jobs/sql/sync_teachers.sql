SELECT t.*, record_id IS NULL AS created
FROM rebuild_teachers t
JOIN pending_terms ON id = teacher_id
LEFT JOIN crm_records ON object_name = 'teacher' AND external_id = teacher_id
