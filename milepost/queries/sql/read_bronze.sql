-- Every delivered row with its date.
SELECT * EXCLUDE (received_at), ts::DATE AS date FROM ${source}
