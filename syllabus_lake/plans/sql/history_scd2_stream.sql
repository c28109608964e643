-- uses: history_scd2
-- Once every capture has arrived, the maintained table equals the batch history.
SELECT * FROM history_scd2
