-- The original readings that have both a temperature and a date.
-- uses: typed_readings
SELECT * FROM typed_readings
WHERE revision_id IS NULL AND temperature IS NOT NULL AND reading_date IS NOT NULL
