-- Procedure dimension as stored.
SELECT procedure_id, procedure_code, description FROM procedures
