-- Trimmed dataset dates at day, month or year precision.
SELECT id, @LENIENT_DATE:date@ AS dataset_date FROM datasets
