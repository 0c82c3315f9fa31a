-- The repeatable 80/20 split of the training rows.
SELECT source_file, line_no, bucket, split FROM ({{hash_split}})
