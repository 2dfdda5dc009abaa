-- The summary rows whose three folder names spell a real date.
SELECT * EXCLUDE (partition_0, partition_1, partition_2, spelled), try_cast(spelled AS DATE) AS summary_date
FROM (SELECT *, partition_0 || '-' || partition_1 || '-' || partition_2 AS spelled FROM archive_summaries)
WHERE length(spelled) = 10 AND CAST(try_cast(spelled AS DATE) AS VARCHAR) = spelled
